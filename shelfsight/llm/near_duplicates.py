"""Near-duplicate detection using MinHash LSH with tensored banding, verifying every edge on the full shingle sets.

Identical sets are deduplicated first. Each member of an LSH bucket is then compared only with the bucket's pivot (its
most central member), so the cost is linear in the bucket size. Buckets that still span several components fall back to
an exact similarity join, so no edge within a bucket is missed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.components import (
    find_connected_components,
    merge_components,
    with_root,
)
from shelfsight.llm.corpus import document_key, deduplicate_by_key, text_or_empty
from shelfsight.llm.minhash import TensoredBands, full_sets, sketches
from shelfsight.llm.set_join import cross_group_candidate_pairs
from shelfsight.llm.staging import staging
from shelfsight.llm.words import chunked_udf
from shelfsight.operators.joins import semi_join, skew_join
from shelfsight.sources.shared import Materializer, materialize_as_parquet

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, halves array<bigint>"
SHINGLE_SET_SCHEMA = "size bigint, shingles array<bigint>, parity array<bigint>"


def _find_shared_half_keys(nodes: DataFrame, bands: TensoredBands) -> DataFrame:
    """Return each node's shared ``left`` and ``right`` half keys, with their total frequency as its ``centrality``.

    A bucket key can only collide if both its halves do, so most nodes are pruned before bucket keys are generated.
    """
    half_keys = nodes.select("node", F.posexplode("halves").alias("place", "half"))
    shared_keys = half_keys.groupBy("half").count().where("count > 1")
    is_left = F.col("place") < bands.width
    by_node = skew_join(half_keys, shared_keys, "half").groupBy("node")
    return by_node.agg(
        F.collect_list(F.when(is_left, F.col("half"))).alias("left"),
        F.collect_list(F.when(~is_left, F.col("half"))).alias("right"),
        F.sum("count").alias("centrality"),
    ).where((F.size("left") > 0) & (F.size("right") > 0))


def _generate_pivot_pairs(shared_keys: DataFrame) -> DataFrame:
    """Pair each ``node`` with the pivot (``other``) of each of its buckets; ``crowded`` flags buckets of 3 or more."""
    members = shared_keys.withColumn("left", F.explode("left")).withColumn(
        "right", F.explode("right")
    )
    members = members.select(
        "node", "centrality", F.xxhash64("left", "right").alias("bucket")
    )
    pivot = F.max(F.struct("centrality", "node"))["node"].alias("other")
    buckets = (
        members.groupBy("bucket")
        .agg(pivot, F.count("*").alias("members"))
        .where("members > 1")
    )
    pairs = skew_join(members, buckets, "bucket").groupBy("node", "other")
    return pairs.agg(F.bool_or(F.col("members") > 2).alias("crowded"))


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_similarity_percent: int
) -> DataFrame:
    left_df = skew_join(
        pairs.where("node != other"),
        shingle_sets.select("node", "size", "shingles"),
        "node",
    )
    right_df = shingle_sets.select("node", "size", "shingles").toDF(
        "other", "other_size", "other_shingles"
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    is_similar = (100 + min_similarity_percent) * overlap >= min_similarity_percent * (
        F.col("size") + F.col("other_size")
    )
    return (
        skew_join(left_df, right_df, "other").where(is_similar).select("node", "other")
    )


def _cluster_similar_sets(
    pairs: DataFrame,
    shingle_sets: DataFrame,
    min_similarity_percent: int,
    materialize: Materializer,
) -> DataFrame:
    roots = find_connected_components(
        materialize(
            _verify_candidate_pairs(pairs, shingle_sets, min_similarity_percent)
        ),
        materialize,
    )
    large_bucket_pairs = materialize(with_root(pairs.where("crowded"), "node", roots))
    split_pivots = (
        large_bucket_pairs.groupBy("other")
        .agg((F.min("root") < F.max("root")).alias("divided"))
        .where("divided")
    )
    unresolved = materialize(
        shingle_sets.join(
            semi_join(large_bucket_pairs, split_pivots, "other")
            .select("node", "root")
            .distinct(),
            "node",
        )
    )
    if unresolved.isEmpty():
        return roots
    edges = materialize(
        _verify_candidate_pairs(
            cross_group_candidate_pairs(
                unresolved, min_similarity_percent, materialize
            ),
            unresolved,
            min_similarity_percent,
        )
    )
    return merge_components(roots, edges, materialize)


def _group_documents(
    docs: DataFrame,
    shingle_words: int,
    min_similarity_percent: int,
    bands: TensoredBands,
) -> DataFrame:
    """Return each input row's ``document`` key, ``n_shingles`` and the minimum key in its group as ``first``."""
    sketch_udf = chunked_udf(
        partial(sketches, width=shingle_words, bands=bands), SKETCH_SCHEMA
    )
    shingle_set_udf = chunked_udf(
        partial(full_sets, width=shingle_words), SHINGLE_SET_SCHEMA
    )
    texts = docs.select(document_key(), text_or_empty())
    with staging(docs.sparkSession) as materialize:
        doc_sketches = materialize(
            texts.select("document", sketch_udf("text").alias("sketch")).select(
                "document", "sketch.*"
            )
        )
        by_fingerprint = doc_sketches.where("n_shingles > 0").groupBy("fingerprint")
        unique_sketches = by_fingerprint.agg(
            F.min("document").alias("document"), F.any_value("halves").alias("halves")
        )
        # Integer ids shuffle more cheaply than fingerprints. They are materialized at once and do not affect results.
        nodes = materialize(
            unique_sketches.withColumn("node", F.monotonically_increasing_id())
        )
        pairs = materialize(
            _generate_pivot_pairs(materialize(_find_shared_half_keys(nodes, bands)))
        )

        candidates = (
            nodes.join(pairs, "node", "left_semi")
            .join(texts, "document")
            .dropDuplicates(["node"])
        )
        shingle_sets = materialize(
            candidates.select("node", shingle_set_udf("text").alias("set")).select(
                "node", "set.*"
            )
        )
        clustered = with_root(
            nodes,
            "node",
            _cluster_similar_sets(
                pairs, shingle_sets, min_similarity_percent, materialize
            ),
        )
        representatives = skew_join(
            clustered,
            clustered.groupBy("root").agg(F.min("document").alias("first")),
            "root",
        )
        grouped = skew_join(
            doc_sketches,
            representatives.select("fingerprint", "first"),
            "fingerprint",
            "left",
        )
        return materialize_as_parquet(
            grouped.select(
                "document", "n_shingles", F.coalesce("first", "document").alias("first")
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity_percent: int = MIN_SIMILARITY_PERCENT,
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingle sets.

    A set contains the distinct ``shingle_words``-word n-grams of the full text, with A-Z lowercased; a shorter text is
    a single shingle. Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the
    group) and ``kept``. With the default bands, the false negative rate at exactly 80% similarity is one in a million.

    A null or blank text has an empty set and matches nothing. Duplicate rows get identical results, and different
    texts with the same id are evaluated separately. A null id sorts last and is kept only if its group has no non-null
    id. Other columns are ignored, and empty input returns no rows.
    """
    groups = _group_documents(docs, shingle_words, min_similarity_percent, bands)
    component_id = F.col("first.doc_id").alias("component_id")
    is_representative = F.equal_null("first.doc_id", "document.doc_id").alias("kept")
    return groups.select(
        "document.doc_id", "n_shingles", component_id, is_representative
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity_percent: int = MIN_SIMILARITY_PERCENT,
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Keep the input row with the lowest id in each group from ``find_near_duplicate_groups``, with all its columns."""
    representatives = _group_documents(
        docs, shingle_words, min_similarity_percent, bands
    ).where("document = first")
    deduplicated = deduplicate_by_key(docs, document_key()).join(
        representatives.select("document").distinct(), "document", "left_semi"
    )
    return deduplicated.select("row.*")
