"""Many-to-one joins that handle data skew by salting hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.partitioning import fits_broadcast, shuffle_partitions

# The row count at which a key is worth salting.
HOT_KEY_ROWS = 50_000

# The maximum number of keys to salt. Any key beyond this limit holds under 0.1% of the rows and is
# joined without salting.
MAX_HOT_KEYS = 1000

_SAMPLED_ROWS_PER_HOT_KEY = 50

# Salted keys are hash-partitioned, so too few salts would be distributed unevenly.
_MIN_SALTS = 256


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    key_source: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join `facts` to `dimension`, which must have one row per `key`.

    `how` is "left" or "inner". A dimension within the session's broadcast threshold is broadcast.
    Otherwise both sides are shuffled: the fact rows of each hot key, including null, are salted
    across all partitions, and its dimension row is replicated for each salt. The salt is a hash of
    the row's content, so `facts` should include an ID if it can contain many exact duplicates.

    Hot keys are detected by sampling `facts`. Pass `key_source` to sample a cheaper DataFrame with
    the same keys instead. Sampling affects only load balancing, never the join result.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or an inner join, not {how!r}")
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    hot_hashes = _hot_key_hashes(
        facts if key_source is None else key_source, key, hot_key_rows
    )
    if not hot_hashes:
        return facts.join(dimension, key, how)

    num_salts = _salt_count(
        key, hot_hashes, max(_MIN_SALTS, shuffle_partitions(facts.sparkSession))
    )
    # Use a deterministic salt: a random one could change on task retry and drop or duplicate rows.
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(*facts.columns), num_salts))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def build_hot_key_filter(
    df: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS
) -> Column | None:
    """Return a predicate matching the hot keys detected by sampling, or None if there are none."""
    hot_hashes = _hot_key_hashes(df, key, hot_key_rows)
    return F.xxhash64(key).isin(hot_hashes) if hot_hashes else None


def _hot_key_hashes(df: DataFrame, key: str, hot_key_rows: int) -> list[int]:
    """Return hashes of the most frequent keys estimated to have at least `hot_key_rows` rows."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows)
    counts = df.select(key).sample(fraction, seed=0).groupBy(F.xxhash64(key)).count()
    hot_keys = counts.filter(F.col("count") >= fraction * hot_key_rows).orderBy(
        F.desc("count")
    )
    return [row[0] for row in hot_keys.take(MAX_HOT_KEYS)]


def _salt_count(key: str, hot_hashes: list[int], num_salts: int) -> Column:
    """Return an expression for a key's salt count: `num_salts` for hot keys, otherwise 1."""
    hashes_sql = ", ".join(f"{value}L" for value in hot_hashes)
    return F.expr(f"IF(xxhash64(`{key}`) IN ({hashes_sql}), {num_salts}L, 1L)")
