"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, conv, length, lit, md5, substring


def surrogate_key(*parts: Column) -> Column:
    """Hash the string columns `parts` into a deterministic 60-bit key.

    Parts are length-prefixed to distinguish ("ab", "c") from ("a", "bc"), and null from any
    string. MD5 is used because any SQL engine can reproduce it.
    """
    encoded = [
        coalesce(concat(length(part), lit(":"), part), lit("-")) for part in parts
    ]
    return conv(substring(md5(concat(*encoded)), 1, 15), 16, 10).cast("bigint")
