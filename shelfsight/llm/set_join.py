"""An exact set-similarity join that finds the missing edges between groups of shingle sets.

It handles oversized MinHash buckets without an all-pairs comparison. Such buckets come from boilerplate and from large
clusters of near duplicates. Documents that share boilerplate are distinguished by their rarest shingles, and in large
clusters only the members outside the largest group are used as probes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.llm.minhash import PARITY_WORDS
from shelfsight.operators.joins import skew_join
from shelfsight.sources.shared import Materializer


def _select_prefix_shingles(
    shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Apply prefix filtering: similar sets share one of their rarest shingles (Bayardo, Ma and Srikant, 2007).

    If a shingle is the rarest one that two sets share, their overlap is limited to that shingle and the more frequent
    ones after it. This gives an upper bound on the size of a matching set, which is returned as ``reach``.
    """
    shingles = shingle_sets.select(
        "node", "root", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("holders"), "shingle"))
        .cast("long")
    )
    ranked = skew_join(shingles, shared_shingles, "shingle").withColumn(
        "following", suffix_length
    )
    max_match_size = F.floor(
        F.col("following") * (100 + threshold_percent) / threshold_percent
    ) - F.col("size")
    in_prefix = 100 * F.col("following") >= threshold_percent * F.col("size")
    return ranked.where(in_prefix).select(
        "shingle", "node", "root", "size", max_match_size.alias("reach")
    )


def _passes_similarity_prefilter(
    left: Column, right: Column, threshold_percent: int
) -> Column:
    """Check if two sets can meet the threshold. Each differing parity bit implies a shingle that only one set has."""
    hamming_distance = sum(
        F.bit_count(left["parity"][i].bitwiseXOR(right["parity"][i]))
        for i in range(PARITY_WORDS)
    )
    return (100 + threshold_percent) * hamming_distance <= (100 - threshold_percent) * (
        left["size"] + right["size"]
    )


def cross_group_candidate_pairs(
    shingle_sets: DataFrame, threshold_percent: int, materialize: Materializer
) -> DataFrame:
    """Return a superset of the (``node``, ``other``) pairs that differ in ``root`` and meet ``threshold_percent``."""
    prefix_shingles = materialize(
        _select_prefix_shingles(shingle_sets, threshold_percent)
    )
    group_counts = prefix_shingles.groupBy("shingle", "root").count()
    largest_root = F.max(F.struct("count", "root"))["root"]
    largest_groups = group_counts.groupBy("shingle").agg(
        largest_root.alias("main"), F.count("*").alias("n")
    )
    cross_group_shingles = skew_join(
        prefix_shingles, largest_groups.where("n > 1"), "shingle"
    )
    postings = skew_join(
        cross_group_shingles, shingle_sets.select("node", "parity"), "node"
    )
    posting = F.struct(
        "node",
        "root",
        "size",
        "reach",
        "parity",
        (F.col("root") == F.col("main")).alias("in_main"),
    )
    postings = materialize(postings.select("shingle", "size", posting.alias("posting")))

    probe = F.col("probe")
    candidate = F.col("posting")
    probes = postings.where(~candidate["in_main"]).select(
        "shingle", candidate.alias("probe")
    )
    size_bounds = postings.groupBy("shingle", "size").agg(
        F.max("posting.reach").alias("reach")
    )
    size_filtered_probes = probes.join(size_bounds, "shingle").where(
        (F.col("size") <= probe["reach"]) & (probe["size"] <= F.col("reach"))
    )
    is_canonical_pair = candidate["in_main"] | (probe["root"] < candidate["root"])
    may_be_similar = (
        probe["size"] <= candidate["reach"]
    ) & _passes_similarity_prefilter(probe, candidate, threshold_percent)
    pairs = size_filtered_probes.join(postings, ["shingle", "size"]).where(
        is_canonical_pair & may_be_similar
    )
    return pairs.select(
        probe["node"].alias("node"), candidate["node"].alias("other")
    ).distinct()
