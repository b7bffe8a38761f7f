"""Seeded row sampling that does not depend on how the data is partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def sample_rows(df: DataFrame, fraction: float, seed: int = 42, key: list[str] | None = None) -> DataFrame:
    """Keep about ``fraction`` of the rows.

    With ``key``, a row is kept when a seeded hash of its key falls below the fraction,
    so the same keys are kept whatever the partitioning or the run; without a key,
    Spark's Bernoulli sample with the seed is used.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key], F.lit(seed)), F.lit(_BUCKETS))
    return df.where(bucket < F.lit(int(fraction * _BUCKETS)))
