"""Deterministic hash bucketing for reproducible sampling.

Buckets are derived from the row's values, so they are stable across task retries and do not depend
on row order or partitioning. Different salts give independent assignments.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(salt: str, key: Column, num_buckets: int) -> Column:
    """Return a bucket in [0, num_buckets) that any system with MD5 can reproduce.

    The bucket is the first eight hex digits of the MD5 of "<salt>:<key>", modulo `num_buckets`.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets


def hash_bucket(salt: str, keys: list[Column | str], num_buckets: int) -> Column:
    """Hash any number of columns to a bucket in [0, num_buckets). Cheaper than `md5_bucket`."""
    return F.pmod(F.xxhash64(F.lit(salt), *keys), F.lit(num_buckets)).cast("int")
