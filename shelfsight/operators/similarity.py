"""Exact similarity joins that avoid all-pairs comparisons."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.operators.joins import skew_join
from shelfsight.sources.shared import materialize_as_parquet

# Blocks with more patterns than this are split further before their patterns are compared.
LARGE_BLOCK_THRESHOLD = 64
# Lists with more items than this use an inverted index instead of enumerating all item pairs.
LONG_LIST_THRESHOLD = 24


def _append_segment_to_block_key(
    df: DataFrame, num_segments: int, shift: Column
) -> DataFrame:
    """Remove segment ``part`` of a pattern of length ``span`` from ``rest`` and hash it into the ``block`` key."""
    span, segment_index = F.col("span"), F.col("part")
    start = F.floor(span * segment_index / num_segments).cast("int")
    width = F.floor(span * (segment_index + 1) / num_segments).cast("int") - start
    start = start + shift
    return (
        df.where((start >= 0) & (start + width <= F.length("rest")))
        .withColumns(
            {
                "block": F.xxhash64(
                    "block", span, segment_index, F.substr("rest", start + 1, width)
                ),
                "rest": F.concat(
                    F.left("rest", start), F.substr("rest", start + width + 1)
                ),
                "span": span - width,
            }
        )
        .drop("part", "shift")
    )


def _pattern_segments(patterns: DataFrame, max_dist: int) -> DataFrame:
    segments = patterns.withColumn("part", F.explode(F.lit(list(range(max_dist + 1)))))
    return _append_segment_to_block_key(segments, max_dist + 1, F.lit(0))


def _text_segments(texts: DataFrame, max_dist: int) -> DataFrame:
    """Generate the substrings that could match a pattern segment, given the edit budget before and after it."""
    positions = [
        F.struct(F.lit(segment_index).alias("part"), F.lit(shift).alias("shift"))
        for segment_index in range(max_dist + 1)
        for shift in range(-segment_index, segment_index + 1)
    ]
    edits_after = F.abs(F.length("rest") - F.col("span") - F.col("shift"))
    segments = texts.select("*", F.inline(F.array(*positions))).where(
        edits_after <= max_dist - F.col("part")
    )
    return _append_segment_to_block_key(segments, max_dist + 1, F.col("shift"))


def edit_distance_join(
    patterns: DataFrame, texts: DataFrame, max_dist: int
) -> DataFrame:
    """Join each distinct ``pattern`` to the rows of ``texts`` whose ``text`` is within edit distance ``max_dist``.

    If a pattern is split into ``max_dist + 1`` segments, any match contains at least one of them unchanged (Li, Deng,
    Wang and Feng, Pass-Join, 2011), so candidates come from an equi-join on segments. A segment shared by many
    patterns, such as "the history of", would produce an oversized block. It is removed from both strings instead,
    which cannot increase their distance, and the remainders are segmented again. This bounds the number of patterns
    each text is compared with per block without losing matches.
    """
    columns = texts.columns
    length = F.length("text")
    patterns = patterns.select("pattern").distinct()
    patterns = patterns.withColumns(
        {"block": F.lit(0), "rest": F.col("pattern"), "span": F.length("pattern")}
    )
    texts = texts.withColumns({"block": F.lit(0), "rest": F.col("text")})
    texts = texts.withColumn(
        "span",
        F.explode(
            F.sequence(F.greatest(length - max_dist, F.lit(0)), length + max_dist)
        ),
    )
    candidates = []
    while True:
        pattern_segments = materialize_as_parquet(_pattern_segments(patterns, max_dist))
        text_segments = _text_segments(texts, max_dist)
        sizes = (
            pattern_segments.where(F.col("span") > max_dist).groupBy("block").count()
        )
        large_blocks = materialize_as_parquet(
            sizes.where(F.col("count") > LARGE_BLOCK_THRESHOLD).select("block")
        )
        small_blocks = skew_join(
            pattern_segments, large_blocks, "block", "left_anti"
        ).select("block", "pattern")
        candidates.append(
            skew_join(text_segments, small_blocks, "block").select("pattern", *columns)
        )
        if large_blocks.isEmpty():
            break
        patterns = skew_join(pattern_segments, large_blocks, "block", "left_semi")
        texts = materialize_as_parquet(
            skew_join(text_segments, large_blocks, "block", "left_semi").distinct()
        )
    pairs = reduce(DataFrame.unionByName, candidates).withColumn(
        "distance", F.levenshtein("pattern", "text", max_dist)
    )
    return pairs.where(F.col("distance") >= 0).distinct()


def _is_candidate_pair(source: Column, target: Column, inv_jaccard: int) -> Column:
    """Check that a pair is in canonical order (rarer item first) and its counts can reach the Jaccard threshold."""
    return (source < target) & (source["lists"] * inv_jaccard >= target["lists"])


def _short_list_overlaps(postings: DataFrame, inv_jaccard: int) -> DataFrame:
    """Count co-occurrences by enumerating pairs. List length is bounded, so cost is linear in the number of lists."""
    lists = postings.groupBy("list_id", "copies").agg(
        F.collect_list("entry").alias("entries")
    )
    sources = lists.withColumn("source", F.explode("entries"))
    targets = F.filter(
        "entries", lambda entry: _is_candidate_pair(F.col("source"), entry, inv_jaccard)
    )
    pairs = sources.select("source", F.explode(targets).alias("target"), "copies")
    return pairs.groupBy("source", "target").agg(F.sum("copies").alias("copies"))


def _long_list_overlaps(
    postings: DataFrame, short_pairs: DataFrame, min_overlap: int, inv_jaccard: int
) -> DataFrame:
    """Find the co-occurrences of candidate pairs in the long lists.

    A pair missing from ``short_pairs`` can qualify only if both items reach the overlap thresholds in long lists
    alone, so items that appear in too few long lists are pruned before new candidates are generated.
    """
    long_counts = postings.groupBy("entry").agg(F.sum("copies").alias("long"))
    frequent = long_counts.where(
        (F.col("long") >= min_overlap)
        & (F.col("long") * inv_jaccard >= F.col("entry.lists"))
    )
    pruned = skew_join(postings, frequent, "entry", "left_semi")

    def alias_entry(df: DataFrame, name: str) -> DataFrame:
        return df.select("list_id", "copies", F.col("entry").alias(name))

    long_pairs = skew_join(
        alias_entry(pruned, "source"),
        alias_entry(pruned, "target"),
        ["list_id", "copies"],
    )
    long_pairs = long_pairs.where(
        _is_candidate_pair(F.col("source"), F.col("target"), inv_jaccard)
    )
    candidates = (
        long_pairs.select("source", "target")
        .union(short_pairs.select("source", "target"))
        .distinct()
    )
    with_source = skew_join(candidates, alias_entry(postings, "source"), "source")
    with_both = skew_join(
        with_source, alias_entry(postings, "target"), ["list_id", "target"], "left_semi"
    )
    return with_both.select("source", "target", "copies")


def find_cooccurring_items(
    lists: DataFrame, min_overlap: int, inv_jaccard: int
) -> tuple[DataFrame, DataFrame]:
    """Find items that frequently co-occur in the array column ``items``.

    Two items are linked if at least ``min_overlap`` lists contain both and their Jaccard similarity is at least
    ``1 / inv_jaccard``. Returns edges (``source``, ``target``) with the same connected components as the full graph,
    and the number of ``lists`` per ``item``. Identical lists are deduplicated and weighted by their count. Before
    pairs are generated, items too rare to be linked are dropped, and items that occur in exactly the same lists are
    linked to a single representative, the minimum item.
    """
    distinct_lists = lists.groupBy(
        F.sort_array(F.array_distinct(F.array_compact("items"))).alias("items")
    ).count()
    postings = materialize_as_parquet(
        distinct_lists.select(
            F.unhex(F.md5(F.to_json("items"))).alias("list_id"),
            F.col("count").alias("copies"),
            (F.size("items") > LONG_LIST_THRESHOLD).alias("is_long"),
            "items",
        ).select("list_id", "copies", "is_long", F.explode("items").alias("item"))
    )
    fingerprint = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "list_id")) for seed in range(2)]
    ).alias("holders")
    counts = postings.groupBy("item").agg(F.sum("copies").alias("lists"), fingerprint)
    counts = materialize_as_parquet(counts.where(F.col("lists") >= min_overlap))
    canonical = counts.groupBy("holders", "lists").agg(F.min("item").alias("item"))
    duplicates = skew_join(
        counts, canonical.toDF("holders", "lists", "delegate"), "holders"
    ).where("item != delegate")
    entries = skew_join(postings, canonical, "item").withColumn(
        "entry", F.struct("lists", "item")
    )
    pairs = _short_list_overlaps(entries.where(~F.col("is_long")), inv_jaccard)
    if not postings.where("is_long").isEmpty():
        pairs = materialize_as_parquet(pairs)
        pairs = pairs.unionByName(
            _long_list_overlaps(
                entries.where("is_long"), pairs, min_overlap, inv_jaccard
            )
        )
        pairs = pairs.groupBy("source", "target").agg(F.sum("copies").alias("copies"))
    intersection_size = F.col("copies")
    union_size = F.col("source.lists") + F.col("target.lists") - intersection_size
    edges = pairs.where(
        (intersection_size >= min_overlap)
        & (intersection_size * inv_jaccard >= union_size)
    )
    edges = edges.select("source.item", "target.item").union(
        duplicates.select("item", "delegate")
    )
    return edges.toDF("source", "target"), counts.drop("holders")
