"""Reproducible row assignment from a key: the result depends on the key alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_value(key: Column | str, salt: str) -> Column:
    """First 8 hex digits of ``md5(salt || key)`` read as an unsigned integer (bigint).

    The value does not depend on partitioning or row order, so splits and folds
    built on it are identical on every run and every cluster size.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_bucket(key: Column | str, salt: str, buckets: int) -> Column:
    """``md5_prefix_value(key, salt) % buckets`` as an int in ``[0, buckets)``."""
    return (md5_prefix_value(key, salt) % F.lit(buckets)).cast("int")
