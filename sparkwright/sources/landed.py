"""Landed text files stored one line per row: (file, line_no, line), line 1 a header.

Lines are split with Spark's CSV parser (``from_csv``, quotes honoured) into string
fields and then cast with ``try_cast``, so a bad value becomes NULL instead of failing
the job; callers decide whether such a line is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def data_lines(landed: DataFrame, prefix: str) -> DataFrame:
    """Data lines (header skipped) of files whose path starts with ``prefix``."""
    return landed.where(F.col("file").startswith(prefix) & (F.col("line_no") > 1))


def field_count(line: Column, sep: str = ",") -> Column:
    """Number of fields of a CSV line, separators inside double quotes not counted."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    return F.size(F.split(unquoted, sep if sep != "|" else "\\|"))


def split_fields(line: Column, names: list[str], sep: str = ",") -> Column:
    """Struct of the line's first ``len(names)`` fields as strings; empty fields are NULL."""
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(line, schema, {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"})


def parse_lines(lines: DataFrame, names: list[str], sep: str = ",", keep: list[str] | None = None) -> DataFrame:
    """Lines split into named string columns, plus ``file``, ``line_no`` and ``n_fields``."""
    keep = keep or ["file", "line_no"]
    parsed = lines.select(*keep, "line", field_count(F.col("line"), sep).alias("n_fields"),
                          split_fields(F.col("line"), names, sep).alias("_f"))
    return parsed.select(*keep, "line", "n_fields", *[F.col("_f").getField(n).alias(n) for n in names])


TELECOM_USERS = ["user_id", "age", "churn_date", "city", "first_name", "last_name", "reg_date", "tariff"]
TELECOM_CALLS = ["id", "call_date", "duration", "user_id"]
TELECOM_MESSAGES = ["id", "message_date", "user_id"]
TELECOM_INTERNET = ["row_index", "id", "mb_used", "session_date", "user_id"]
TELECOM_TARIFFS = ["messages_included", "mb_per_month_included", "minutes_included", "rub_monthly_fee", "rub_per_gb",
                   "rub_per_message", "rub_per_minute", "tariff_name"]


def telecom_users(landed: DataFrame) -> DataFrame:
    u = parse_lines(data_lines(landed, "telecom/users_"), TELECOM_USERS)
    return u.select(F.col("user_id").try_cast("bigint").alias("user_id"), F.col("age").try_cast("int").alias("age"),
                    F.col("churn_date").try_cast("date").alias("churn_date"), "city", "first_name", "last_name",
                    F.col("reg_date").try_cast("date").alias("reg_date"), "tariff").where(
        F.col("user_id").isNotNull())


def telecom_calls(landed: DataFrame) -> DataFrame:
    c = parse_lines(data_lines(landed, "telecom/calls_"), TELECOM_CALLS)
    return c.select("id", F.col("call_date").try_cast("date").alias("call_date"),
                    F.col("duration").try_cast("double").alias("duration"),
                    F.col("user_id").try_cast("bigint").alias("user_id"))


def telecom_messages(landed: DataFrame) -> DataFrame:
    m = parse_lines(data_lines(landed, "telecom/messages_"), TELECOM_MESSAGES)
    return m.select("id", F.col("message_date").try_cast("date").alias("message_date"),
                    F.col("user_id").try_cast("bigint").alias("user_id"))


def telecom_internet(landed: DataFrame) -> DataFrame:
    i = parse_lines(data_lines(landed, "telecom/internet_"), TELECOM_INTERNET)
    return i.select("id", F.col("mb_used").try_cast("double").alias("mb_used"),
                    F.col("session_date").try_cast("date").alias("session_date"),
                    F.col("user_id").try_cast("bigint").alias("user_id"))


def telecom_tariffs(landed: DataFrame) -> DataFrame:
    t = parse_lines(data_lines(landed, "telecom/tariffs.csv"), TELECOM_TARIFFS)
    return t.select(*[F.col(c).try_cast("double").alias(c) for c in TELECOM_TARIFFS[:-1]], "tariff_name")


BANK_FIELDS = ["RowNumber", "CustomerId", "Surname", "CreditScore", "Geography", "Gender", "Age", "Tenure", "Balance",
               "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary", "Exited"]
BANK_TYPES = {"RowNumber": "bigint", "CustomerId": "bigint", "CreditScore": "int", "Age": "int", "Tenure": "int",
              "Balance": "double", "NumOfProducts": "int", "HasCrCard": "int", "IsActiveMember": "int",
              "EstimatedSalary": "double", "Exited": "int"}


def bank_customers(landed: DataFrame) -> DataFrame:
    """Bank customer lines, typed; an empty Tenure is NULL."""
    b = parse_lines(data_lines(landed, "bank/"), BANK_FIELDS)
    return b.select("file", "line_no", *[
        F.col(c).try_cast(BANK_TYPES[c]).alias(c) if c in BANK_TYPES else F.col(c) for c in BANK_FIELDS])
