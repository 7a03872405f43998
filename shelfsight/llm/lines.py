"""Fuzzy line deduplication using only DataFrame functions.

Lines are normalized and exact duplicates collapsed. Each SimHash is split into blocks; by the pigeonhole principle, two
hashes that differ in few bits agree on several whole blocks, which are the join keys (Manku, Jain and Das Sarma, 2007).
This clusters the closest near-duplicates, and an exact join on word n-grams then finds all remaining similar lines.
Lines within the edit distance threshold are linked, and one occurrence is kept per connected component.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.components import (
    find_connected_components,
    merge_components,
    with_root,
)
from shelfsight.llm.corpus import document_key
from shelfsight.llm.line_groups import (
    find_bridge_pairs,
    contested_buckets,
    pairs_across_groups,
)
from shelfsight.llm.line_join import build_ngram_buckets, generate_pivot_pairs
from shelfsight.llm.line_similarity import (
    HASH_BITS,
    are_similar,
    normalize_line,
    compute_simhashes,
    encode_words_as_symbols,
)
from shelfsight.llm.staging import staging
from shelfsight.operators.joins import skew_join
from shelfsight.sources.shared import Materializer, materialize_as_parquet


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for treating two lines as duplicates.

    Lines match if and only if their word-level edit distance is at most ``100 - min_similarity_percent`` percent of the
    longer line's word count. The other settings tune the first pass and never change the result: SimHashes within
    Hamming distance ``sure_bits`` share a bucket, and those within ``near_bits`` of its pivot are compared with it.
    """

    min_similarity_percent: int = 80
    sure_bits: int = 3
    near_bits: int = 12

    @property
    def fewest_words(self) -> int:
        """Minimum word count for fuzzy matching. For shorter lines, even one insertion exceeds the threshold."""
        return 99 // max(100 - self.min_similarity_percent, 1)

    def masks(self, n_lines: int) -> list[int]:
        """Return a bit mask per join key, each omitting ``sure_bits`` blocks out of enough to make collisions rare."""
        n_blocks = self.sure_bits + 2
        while HASH_BITS * (n_blocks - self.sure_bits) / n_blocks < n_lines.bit_length():
            n_blocks += 1
        block_combinations = combinations(range(n_blocks), n_blocks - self.sure_bits)
        masks = [
            sum(1 << bit for bit in range(HASH_BITS) if bit % n_blocks in key_blocks)
            for key_blocks in block_combinations
        ]
        return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-empty line, with its corpus position ``place``, its ``text`` and text hash ``spelling``."""
    keyed_docs = docs.select(document_key(), "text")
    lines = keyed_docs.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "text")
    ).where("text != ''")
    return lines.select(
        F.struct("document", "number").alias("place"),
        "text",
        F.xxhash64("text").alias("spelling"),
    )


def _normalize_distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Normalize each distinct line with words into ``normal``, adding a ``line`` id, ``node`` hash and ``size``."""
    # Drop empty results with a generator, because a filter would evaluate the normalization twice per line.
    normalized_text = F.explode(
        F.array_remove(F.array(normalize_line(F.col("text"))), "")
    )
    normalized_lines = (
        occurrences.select("text")
        .distinct()
        .select(F.xxhash64("text").alias("spelling"), normalized_text.alias("normal"))
    )
    word_count = (
        F.octet_length("normal") - F.octet_length(F.replace("normal", F.lit(" "))) + 1
    )
    return normalized_lines.withColumns(
        {
            "line": F.monotonically_increasing_id(),
            "node": F.xxhash64("normal"),
            "size": word_count,
        }
    )


def _find_shared_buckets(
    hashes: DataFrame, config: LineMatchConfig, store: Materializer
) -> DataFrame:
    """Return the members of each ``bucket`` with multiple lines, dropping two-line buckets caused by chance collisions."""
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("simhash").bitwiseAND(mask))
        for mask in config.masks(hashes.count())
    ]
    members = hashes.withColumn("bucket", F.explode(F.array(*bucket_keys)))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("count"), F.bit_count(F.bit_xor("simhash")).alias("gap")
    )
    shared_buckets = bucket_stats.where(
        (F.col("count") > 2)
        | (F.col("count") == 2) & (F.col("gap") <= config.near_bits)
    )
    return store(
        members.join(
            store(shared_buckets.select("bucket")).hint("shuffle_hash"), "bucket"
        )
    )


def _hamming_distance() -> Column:
    return F.bit_count(F.col("simhash").bitwiseXOR(F.col("other_hash")))


def _generate_pivot_pairs(members: DataFrame, near_bits: int) -> DataFrame:
    """Pair each line with its buckets' pivots (lowest ``node``) within ``near_bits``. This is linear in bucket size."""
    pivot_columns = F.min("node").alias("other"), F.min_by("simhash", "node").alias(
        "other_hash"
    )
    pairs = skew_join(
        members, members.groupBy("bucket").agg(*pivot_columns), "bucket"
    ).where("node != other")
    return pairs.where(_hamming_distance() <= near_bits).select("node", "other")


def _cluster_similar_lines(
    normalized_lines: DataFrame, config: LineMatchConfig, store: Materializer
) -> DataFrame:
    """Return the component roots of similar lines, linking pivot pairs, then bridge pairs, then all remaining pairs.

    Lines that share too few n-grams with the rest of the corpus to have any match are filtered out first.
    """
    percent = config.min_similarity_percent
    ngram_buckets = build_ngram_buckets(
        normalized_lines.where(F.col("size") >= config.fewest_words), percent, store
    )
    candidate_nodes = ngram_buckets.select("node").distinct().hint("shuffle_hash")
    candidates = store(
        normalized_lines.select("node", "normal")
        .join(candidate_nodes, "node")
        .distinct()
    )
    simhash_buckets = _find_shared_buckets(
        store(compute_simhashes(candidates, "node")), config, store
    )
    encoded_lines = store(
        candidates.select(
            "node", encode_words_as_symbols(F.split("normal", " ")).alias("symbols")
        )
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        encoded_pairs = skew_join(
            skew_join(pairs, encoded_lines, "node"),
            encoded_lines.toDF("other", "other_symbols"),
            "other",
        )
        return store(
            encoded_pairs.where(
                are_similar(F.col("symbols"), F.col("other_symbols"), percent)
            ).select("node", "other")
        )

    pivot_pairs = _generate_pivot_pairs(simhash_buckets, config.near_bits).union(
        generate_pivot_pairs(ngram_buckets)
    )
    distinct_pivot_pairs = store(
        pivot_pairs.select(F.greatest("node", "other"), F.least("node", "other"))
        .toDF("node", "other")
        .distinct()
    )
    roots = find_connected_components(verify_pairs(distinct_pivot_pairs), store)
    contested = contested_buckets(ngram_buckets, candidates, roots, store)
    roots = merge_components(
        roots, verify_pairs(store(find_bridge_pairs(contested, percent))), store
    )
    remaining_pairs = pairs_across_groups(contested, candidates, roots, percent, store)
    return merge_components(
        roots,
        verify_pairs(
            store(
                remaining_pairs.join(
                    distinct_pivot_pairs, ["node", "other"], "left_anti"
                )
            )
        ),
        store,
    )


def _find_lines_to_remove(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the zero-based numbers of the duplicate lines as ``removed``, for each ``document`` that has any."""
    with staging(docs.sparkSession) as store:
        occurrences = _explode_lines(docs)
        normalized_lines = store(_normalize_distinct_lines(occurrences))
        line_roots = with_root(
            normalized_lines.select("spelling", "node"),
            "node",
            _cluster_similar_lines(normalized_lines, config, store),
        )
        cluster_members = store(
            skew_join(occurrences, line_roots.hint("shuffle_hash"), "spelling").select(
                "root", "place"
            )
        )
        duplicate_roots = (
            cluster_members.groupBy("root")
            .count()
            .where("count > 1")
            .select("root")
            .hint("shuffle_hash")
        )
        cluster_members = store(skew_join(cluster_members, duplicate_roots, "root"))
        with_first_position = skew_join(
            cluster_members,
            cluster_members.groupBy("root").agg(F.min("place").alias("first")),
            "root",
        )
        removed_line_numbers = F.sort_array(F.collect_set("place.number")).alias(
            "removed"
        )
        return materialize_as_parquet(
            with_first_position.where("place != first")
            .groupBy("place.document")
            .agg(removed_line_numbers)
        )


def _apply_line_removals(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each input row as a ``row`` struct, with the ``removed`` line numbers and the deduplicated ``text``."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.concat_ws(
            "\n", F.transform(remaining_indices, lambda index: F.get(lines, index))
        )

    # Bind the lines to a lambda argument so the text is split once; a column could be re-evaluated for each line.
    deduplicated_text = F.transform(
        F.array(F.split("row.text", "\n")), join_remaining_lines
    )[0]
    keyed_rows = docs.select(F.struct("*").alias("row"), document_key())
    with_removals = skew_join(
        keyed_rows, _find_lines_to_remove(docs, config), "document", "left"
    )
    return with_removals.withColumn(
        "text",
        F.when(F.isnull("removed"), F.col("row.text")).otherwise(deduplicated_text),
    )


def deduplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Keep only the first occurrence, by ``doc_id`` and then line number, of each cluster of equal or similar lines.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed``, the zero-based ``removed`` line numbers and
    the remaining ``text``, whose lines are unchanged. Comparison ignores case, punctuation and whitespace, and lines
    without any words are always kept.

    A null text stays null and has no lines; texts and lines are never truncated. Duplicate rows count as one document
    and get identical results, while different texts with the same id are ordered by their hash. Null ids sort last.
    Other columns are ignored, and empty input returns no rows.
    """
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return _apply_line_removals(docs.select("doc_id", "text"), config).select(
        "document.doc_id",
        F.zeroifnull(F.array_size(F.split("row.text", "\n")))
        .cast("long")
        .alias("n_lines"),
        F.size(removed).cast("long").alias("n_removed"),
        removed.alias("removed"),
        "text",
    )


def drop_repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return the input rows with all their columns, with ``text`` deduplicated as in ``deduplicate_lines``."""
    return (
        _apply_line_removals(docs, config)
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )
