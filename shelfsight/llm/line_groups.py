"""Exact search for similar lines that share a bucket but still belong to different connected components.

A bucket's largest component is its ``main`` component, and its remaining lines are ``outsiders``. If there are few
outsiders, each is compared with the whole bucket. A crowded bucket contains either components of near-duplicates that
can be merged with one bridge pair each, or variants of a template. Variants differ in their rarest words, so they are
re-bucketed by those words (prefix and positional filtering; Xiao, Wang, Lin and Yu, 2008).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.llm.components import with_root
from shelfsight.llm.line_similarity import max_allowed_edits
from shelfsight.operators.joins import semi_join, skew_join
from shelfsight.sources.shared import Materializer

# A bucket with more outsiders than this is crowded. This only affects the strategy used to find its pairs.
MAX_UNCROWDED_OUTSIDERS = 8
# Up to this many pairs per word in a bucket family, prefiltering the pairs is cheaper than counting word frequencies.
PAIRS_PER_WORD = 2
# Crowded buckets are salted into lanes of about this many pairs. Each lane replicates the bucket, so lanes are capped.
LANE_PAIRS, MAX_LANES = 20_000_000, 64
PARITY_COLUMNS = tuple(f"parity{part}" for part in range(8))
LINE_ATTRIBUTE_COLUMNS = ("node", "size", "rest", "needed", "weight", *PARITY_COLUMNS)


def _explode_word_hashes(lines: DataFrame, *keys: str) -> DataFrame:
    """Explode ``normal`` into ``keys`` (including ``node``) and a ``word`` hash. Repeated words get distinct hashes."""
    words = lines.repartition("node").select(
        *keys, F.explode(F.split("normal", " ")).alias("word")
    )
    word_counts = words.groupBy(*keys, F.xxhash64("word").alias("word")).count()
    occurrences = word_counts.withColumn(
        "nth", F.explode(F.sequence(F.lit(1), "count"))
    )
    return occurrences.select(*keys, F.xxhash64("word", "nth").alias("word"))


def _compute_parity_bitmaps(lines: DataFrame) -> DataFrame:
    """Compute a parity bitmap per unique ``node``, in which each word of ``normal`` flips one bit.

    Each occurrence of a word is hashed separately. Otherwise repeats would cancel out and repetitive lines look alike.
    """
    bit_positions = _explode_word_hashes(lines, "node").withColumn(
        "code", F.pmod("word", 64 * len(PARITY_COLUMNS)).cast("int")
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("code").bitwiseAND(63)
    )
    part_masks = [
        F.when(F.shiftright("code", 6) == part, bit_mask).otherwise(0)
        for part in range(len(PARITY_COLUMNS))
    ]
    parities = [
        F.bit_xor(mask).alias(name) for mask, name in zip(part_masks, PARITY_COLUMNS)
    ]
    return bit_positions.groupBy("node").agg(*parities)


def _parity_distance() -> Column:
    return sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in PARITY_COLUMNS
    )


def _passes_similarity_prefilter(percent: int) -> Column:
    """Check whether a pair passes the positional and parity filters.

    A word substitution flips at most two parity bits, and an insertion or deletion flips one. In the first bucket that
    two lines share, each line's ``rest`` is an upper bound on the number of words they have in common.
    """
    max_size = F.greatest("size", "other_size")
    max_edits = max_allowed_edits(max_size, percent)
    size_diff = F.abs(F.col("size") - F.col("other_size"))
    return (F.least("rest", "other_rest") >= max_size - max_edits) & (
        _parity_distance() <= 2 * max_edits - size_diff
    )


def _ordered_edge_columns() -> tuple[Column, Column]:
    return F.greatest("node", "other_node").alias("node"), F.least(
        "node", "other_node"
    ).alias("other")


def _is_crowded() -> Column:
    return F.col("outsiders") > MAX_UNCROWDED_OUTSIDERS


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding ``main``, ``outsiders`` and ``lanes``."""
    component_sizes = members.groupBy("bucket", "root").count().groupBy("bucket")
    n_outsiders = F.sum("count") - F.max("count")
    n_lanes = F.least(
        F.ceil(n_outsiders / LANE_PAIRS * F.sum("count")), F.lit(MAX_LANES)
    )
    bucket_stats = component_sizes.agg(
        F.max_by("root", "count").alias("main"),
        n_outsiders.alias("outsiders"),
        n_lanes.alias("lanes"),
    )
    return skew_join(members, bucket_stats.where("outsiders > 0"), "bucket")


def contested_buckets(
    members: DataFrame, lines: DataFrame, roots: DataFrame, store: Materializer
) -> DataFrame:
    """Return the ``members`` of n-gram buckets that span multiple components in ``roots``, with prefilter columns."""
    contested = store(
        _filter_multi_component_buckets(
            store(with_root(members.drop("typicality"), "node", roots))
        )
    )
    parities = _compute_parity_bitmaps(semi_join(lines, contested, "node"))
    return store(skew_join(contested, parities, "node")).withColumn(
        "rest", F.col("size")
    )


def find_bridge_pairs(contested: DataFrame, percent: int) -> DataFrame:
    """Return the best candidate pair (``node`` > ``other``) for components adjacent by line size in a crowded bucket."""
    size_window = Window.partitionBy("bucket", F.pmod("node", "lanes")).orderBy(
        "size", F.xxhash64("bucket", "node")
    )
    lag_columns = {
        f"other_{name}": F.lag(name).over(size_window)
        for name in (*LINE_ATTRIBUTE_COLUMNS, "root")
    }
    adjacent_pairs = (
        contested.where(_is_crowded())
        .withColumns(lag_columns)
        .where("root != other_root")
        .where(_passes_similarity_prefilter(percent))
    )
    by_component_pair = adjacent_pairs.groupBy(
        F.greatest("root", "other_root"), F.least("root", "other_root")
    )
    return by_component_pair.agg(
        F.min_by(
            F.struct(*_ordered_edge_columns()), _parity_distance() / F.col("size")
        ).alias("pair")
    ).select("pair.*")


def _with_bucket_family(members: DataFrame) -> DataFrame:
    """Assign each bucket a ``family``. Overlapping buckets usually share one, but any assignment finds all pairs."""
    primary_buckets = members.groupBy("node").agg(
        F.max(F.struct("outsiders", "bucket")).alias("home")
    )
    families = (
        skew_join(members, primary_buckets, "node")
        .groupBy("bucket")
        .agg(F.max("home")["bucket"].alias("family"))
    )
    return skew_join(members, families, "bucket")


def _bucket_by_rare_words(
    members: DataFrame, lines: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Bucket each line by its rarest words within the ``family``, using one more word than edits could remove.

    Words that occur in the same lines share a bucket. ``rest`` counts a line's words in this and more frequent buckets.
    """
    family_lines = members.select(
        "family", "node", "size", "root", *PARITY_COLUMNS
    ).distinct()
    words = store(
        _explode_word_hashes(
            skew_join(family_lines, lines, "node"), "family", "node", "size"
        )
    )
    bucket = F.xxhash64("family", F.bit_xor("node")).alias("bucket")
    word_buckets = (
        words.groupBy("family", "word")
        .agg(F.count("*").alias("count"), bucket)
        .where("count > 1")
    )
    shared_words = skew_join(words, word_buckets, ["family", "word"]).repartition(
        "family", "node"
    )
    bucket_weights = shared_words.groupBy(
        "family", "node", "size", "count", "bucket"
    ).agg(F.count("*").alias("weight"))
    frequency_window = Window.partitionBy("family", "node").orderBy(
        F.desc("count"), "bucket"
    )
    ranked = bucket_weights.withColumns(
        {"rest": F.sum("weight").over(frequency_window), "needed": F.lit(1)}
    )
    prefix_buckets = ranked.where(
        F.col("size") - F.col("rest") <= max_allowed_edits(F.col("size"), percent)
    )
    return store(
        skew_join(
            prefix_buckets.drop("size", "count"), family_lines, ["family", "node"]
        )
    )


def _refine_crowded_buckets(
    crowded_members: DataFrame, lines: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Keep each family's n-gram buckets or re-bucket it by rare words, whichever yields fewer candidate pairs."""
    ngram_buckets = store(_with_bucket_family(crowded_members))
    pairs_per_line = ngram_buckets.groupBy("family", "node", "size").agg(
        F.sum("outsiders").alias("pairs")
    )
    family_totals = pairs_per_line.groupBy("family").agg(
        F.sum("pairs").alias("pairs"), F.sum("size").alias("words")
    )
    dense_families = store(
        family_totals.where(F.col("pairs") > PAIRS_PER_WORD * F.col("words"))
    )
    word_buckets = store(
        _filter_multi_component_buckets(
            _bucket_by_rare_words(
                skew_join(ngram_buckets, dense_families, "family"),
                lines,
                percent,
                store,
            )
        )
    )
    pair_counts = dense_families.join(
        word_buckets.groupBy("family").agg(F.sum("outsiders").alias("word_pairs")),
        "family",
        "left",
    )
    rebucketed_families = pair_counts.where(
        F.zeroifnull("word_pairs") < F.col("pairs")
    ).select("family")
    refined = skew_join(
        ngram_buckets, rebucketed_families, "family", "left_anti"
    ).unionByName(skew_join(word_buckets, rebucketed_families, "family"))
    return store(refined.drop("family"))


def _generate_candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pair each outsider with the lines of other components in its bucket that pass the similarity prefilter."""
    members = members.withColumn("root", F.nullif("root", "main"))
    outsiders = members.where("root IS NOT NULL").withColumn(
        "lane", F.pmod("node", "lanes")
    )
    all_lanes = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    replicated = members.select(
        "bucket",
        all_lanes,
        *(
            F.col(name).alias(f"other_{name}")
            for name in (*LINE_ATTRIBUTE_COLUMNS, "root")
        ),
    )
    is_canonical_pair = F.isnull("other_root") | (F.col("root") < F.col("other_root"))
    return outsiders.join(replicated, ["bucket", "lane"]).where(
        is_canonical_pair & _passes_similarity_prefilter(percent)
    )


def pairs_across_groups(
    contested: DataFrame,
    lines: DataFrame,
    roots: DataFrame,
    percent: int,
    store: Materializer,
) -> DataFrame:
    """Return candidate pairs (``node`` > ``other``) covering all similar lines in different components of ``roots``.

    Components may have been merged further since ``contested`` was computed.
    """
    regrouped = store(
        _filter_multi_component_buckets(
            with_root(
                contested.where(_is_crowded()).select(
                    "bucket", *LINE_ATTRIBUTE_COLUMNS
                ),
                "node",
                roots,
            )
        )
    )
    uncrowded_dfs = [
        members.where(~_is_crowded()) for members in (contested, regrouped)
    ]
    members = reduce(
        DataFrame.unionByName,
        uncrowded_dfs,
        _refine_crowded_buckets(regrouped.where(_is_crowded()), lines, percent, store),
    )
    has_min_overlap = F.sum(F.greatest("weight", "other_weight")) >= F.min(
        F.least("needed", "other_needed")
    )
    pairs = (
        _generate_candidate_pairs(members, percent)
        .groupBy(*_ordered_edge_columns())
        .agg(has_min_overlap.alias("enough"))
    )
    return pairs.where("enough").select("node", "other")
