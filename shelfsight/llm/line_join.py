"""Exact candidate generation for pairs of lines that may be within a small word-level edit distance.

An edit changes only the word n-grams that it overlaps, so if all lines sort their n-grams in the same order, similar
lines share some n-grams in their prefixes (prefix filtering; Xiao, Wang and Lin, 2008). Any order finds every pair.
Here the rarest n-grams in the corpus come first, so a line with mostly unique n-grams needs no join key at all. N-grams
that occur in the same lines share a bucket, so a shared passage yields one join key regardless of its length.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.llm.components import with_root
from shelfsight.llm.staging import staging
from shelfsight.operators.joins import skew_join
from shelfsight.sources.shared import Materializer

NGRAM_WORDS = 4
# Shuffled n-grams use well over twice the disk space of the compressed text, so they are counted in multiple passes.
NGRAM_PASSES = 2
# Hashes are truncated to save disk space. A collision only produces a false-positive candidate pair.
NGRAM_HASH_BITS = 47
# Bucket id layout, from the most significant bits: outer n-gram flag, n-gram count, hash of the containing lines.
COUNT_BITS, HOLDER_BITS = 22, 40
# The parity filter is weak on long lines, so require one more shared n-gram for every this many words.
WORDS_PER_EXTRA_NGRAM = 32
# Maximum pivots compared per line. This only affects performance: the cross-component search reads all of its buckets.
PIVOTS_PER_LINE = 2


def _choose_ngram_width(percent: int) -> int:
    """Return an n-gram width small enough that the allowed edits cannot change every n-gram."""
    return min(NGRAM_WORDS, 100 // max(100 - percent, 1))


def _with_ngram_thresholds(lines: DataFrame, percent: int) -> DataFrame:
    """Add ``padding`` (empty words per end), ``intact`` (minimum unchanged inner n-grams) and ``needed`` (overlap).

    One padding word suffices unless edits could then change every n-gram. N-grams with more padding are outer n-grams.
    """
    width = _choose_ngram_width(percent)
    size = F.col("size")
    # A longer match allows more edits, but each insertion changes one fewer n-gram, so this bound holds for any match.
    max_changed = F.floor(size.cast("long") * width * (100 - percent) / 100).cast("int")
    min_intact = size + 3 - width - max_changed
    padding = F.when(min_intact > 0, 1).otherwise(width - 1)
    min_overlap = F.greatest(
        F.least(min_intact, F.floor(size / WORDS_PER_EXTRA_NGRAM).cast("int") + 1),
        F.lit(1),
    )
    return lines.withColumns(
        {"padding": padding, "intact": min_intact, "needed": min_overlap}
    )


def _explode_ngram_hashes(lines: DataFrame, width: int, pass_index: int) -> DataFrame:
    """Return the ``gram`` hash and ``line`` of each n-gram counted in this pass. Outer n-grams have odd hashes."""
    start = F.col("start")
    size = F.col("size")
    padding = F.col("padding")
    tokenized = lines.select(
        "line", size, padding, F.split("normal", " ").alias("words")
    )
    positions = tokenized.withColumn(
        "start", F.explode(F.sequence(-padding, size + padding - width))
    )
    words = [
        F.coalesce(F.get("words", start + offset), F.lit("")) for offset in range(width)
    ]
    is_outer = (start < -1) | (start + width > size + 1)
    ngram_hash = F.shiftrightunsigned(
        F.xxhash64(*words), 64 - NGRAM_HASH_BITS
    ) * 2 + F.when(is_outer, 1).otherwise(0)
    return positions.where(
        F.pmod(F.xxhash64(words[width // 2]), NGRAM_PASSES) == pass_index
    ).select(ngram_hash.alias("gram"), "line")


def _find_shared_ngrams(ngrams: DataFrame) -> DataFrame:
    """Return a ``line`` and ``bucket`` for each occurrence of an n-gram that appears in multiple lines."""
    # Most n-grams occur once, so a sort-based window is much cheaper than aggregating and joining the result back.
    ngram_window = Window.partitionBy("gram")
    aggregates = {"count": F.count("*"), "first": F.min("line"), "last": F.max("line")}
    shared_ngrams = ngrams.withColumns(
        {name: agg.over(ngram_window) for name, agg in aggregates.items()}
    ).where("first != last")
    # Outer n-grams sort last so they never displace an n-gram that could be shared with a line that has no outer ones.
    rank = F.shiftleft(F.col("gram").bitwiseAND(1), COUNT_BITS) + F.least(
        "count", F.lit(2**COUNT_BITS - 1)
    )
    bucket = F.shiftleft(rank, HOLDER_BITS) + F.shiftrightunsigned(
        F.xxhash64("first", "last"), 64 - HOLDER_BITS
    )
    return shared_ngrams.select("line", bucket.alias("bucket"))


def build_ngram_buckets(
    lines: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Return one row per candidate ``node`` and ``bucket``, with the node's n-gram count in the bucket as ``weight``.

    ``lines`` must be materialized, with a unique ``line`` id, the normalized text ``normal``, its ``node`` and its word
    count ``size``. If two lines are ``percent`` similar, one has at least its ``needed`` weight in their shared buckets.
    ``typicality`` increases with the frequency of a line's n-grams, so an original ranks above its edited copies.
    """
    lines_with_thresholds = _with_ngram_thresholds(lines, percent)
    with staging(lines.sparkSession) as temp_store:
        pass_results = [
            temp_store(
                _find_shared_ngrams(
                    _explode_ngram_hashes(
                        lines_with_thresholds, _choose_ngram_width(percent), pass_index
                    )
                )
            )
            for pass_index in range(NGRAM_PASSES)
        ]
        shared_ngrams = reduce(DataFrame.union, pass_results).repartition("line")
        bucket_weights = shared_ngrams.groupBy("line", "bucket").agg(
            F.count("*").alias("weight")
        )
        # N-grams unique to a line are omitted, so inner and outer bucket weights are each accumulated from the end.
        is_outer = F.col("bucket") >= 1 << COUNT_BITS + HOLDER_BITS
        suffix_window = (
            Window.partitionBy("line", is_outer)
            .orderBy(F.desc("bucket"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        ngram_count = F.shiftright("bucket", HOLDER_BITS).bitwiseAND(2**COUNT_BITS - 1)
        full_window = suffix_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        log_frequency_sum = F.sum(F.col("weight") * F.log(ngram_count)).over(
            full_window
        )
        ranked = bucket_weights.withColumns(
            {
                "from_here": F.sum("weight").over(suffix_window),
                "common": log_frequency_sum,
            }
        )
        thresholds = lines_with_thresholds.select(
            "line", "node", "size", "padding", "intact", "needed"
        ).hint("shuffle_hash")
        min_intact = F.col("intact") + F.when(
            is_outer, 2 * (F.col("padding") - 1)
        ).otherwise(0)
        prefix_buckets = ranked.join(thresholds, "line").where(
            F.col("from_here") > min_intact - F.col("needed")
        )
        typicality = (F.col("common") / F.col("size")).cast("float").alias("typicality")
        members = temp_store(
            prefix_buckets.select(
                "node", "size", "needed", typicality, "bucket", "weight"
            )
        )
        shared_buckets = (
            members.groupBy("bucket")
            .agg((F.min("node") != F.max("node")).alias("several"))
            .where("several")
        )
        return store(
            skew_join(members, shared_buckets.select("bucket"), "bucket").distinct()
        )


def generate_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair lines with their buckets' pivots (highest ``typicality``), which clusters near-duplicates in linear time."""
    pivots = members.groupBy("bucket").agg(
        F.max_by("node", "typicality").alias("other")
    )
    pairs = skew_join(members, pivots, "bucket").where("node != other")
    pair_weights = pairs.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
    pivot_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("weight"), "other")
    )
    return (
        pair_weights.withColumn("place", pivot_rank)
        .where(F.col("place") <= PIVOTS_PER_LINE)
        .select("node", "other")
    )
