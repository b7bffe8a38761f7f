"""Name-based keys: RFC 4122 version-5 UUIDs computed with built-in SHA-1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 namespace for DNS names, as hex.
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def uuid5(name: Column, namespace_hex: str = DNS_NAMESPACE_HEX) -> Column:
    """Lower-case UUIDv5 text of ``name`` (UTF-8) in a namespace; equals Python's ``uuid.uuid5``."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(name, "UTF-8")))
    h = F.substring(digest, 1, 32)
    variant = F.lower(F.conv(
        (F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(F.lit(3)).bitwiseOR(F.lit(8))).cast("string"),
        10, 16))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))
