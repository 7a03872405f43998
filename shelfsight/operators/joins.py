"""Equi-joins that spread hot keys over many tasks and avoid shuffling wide rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^27 bits: with ten million lookup keys, the false positive rate is about one in fourteen.
BITMAP_WORDS = 1 << 21
# Any key outside this many most frequent keys accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT_BUCKET = 1_000_000


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames when the left side may be heavily skewed on the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. A side
    that was just grouped by the join key needs none, which silently disables skew handling. Adding the key's hash to
    the join keys forces a shuffle on both sides. A side that Spark measures as small is still broadcast instead.
    """
    keys = [keys] if isinstance(keys, str) else keys
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*keys)) for side in (left, right)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def salted_join(
    events: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    lane_rows: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join raw events to a lookup with one row per key, salting hot keys into buckets of about ``lane_rows`` rows.

    AQE detects skew by compressed size, so it misses a hot key whose rows are narrow and similar. This join counts
    the rows instead, at the cost of an extra scan of the key column.
    """
    hot_keys = (
        events.groupBy(key)
        .count()
        .where(F.col("count") > lane_rows)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
    )
    bucket_counts = F.broadcast(
        hot_keys.select(key, F.ceil(F.col("count") / lane_rows).alias("_lanes"))
    )
    num_buckets = F.coalesce("_lanes", F.lit(1))
    salted = events.join(bucket_counts, key, "left").withColumn(
        "_lanes", F.pmod(F.xxhash64(*events.columns), num_buckets)
    )
    replicated = lookup.join(bucket_counts, key, "left").withColumn(
        "_lanes", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [key, "_lanes"], how).drop("_lanes")


def semi_join(df: DataFrame, lookup: DataFrame, keys: str | list[str]) -> DataFrame:
    """Return the rows whose keys occur in ``lookup``. Either side may contain any number of duplicate keys."""
    return skew_join(df, lookup.select(keys).distinct(), keys, "left_semi").select(
        df.columns
    )


def bitmap_prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in ``lookup`` before any shuffle. An exact join must remove false positives.

    The lookup keys set bits in a hash bitmap, which has at most ``BITMAP_WORDS`` rows and so is safe to broadcast.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )
