"""Substring deduplication: remove passages that already appear in an earlier document.

Each sliding window of words gets a Rabin-Karp hash, Spark finds the first document containing each hash, and matching
windows in later documents are merged into maximal removal intervals.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.llm.corpus import doc_id, get_shuffle_partitions, text_or_empty
from shelfsight.llm.staging import staging
from shelfsight.llm.words import (
    Words,
    chunked_udf,
    iter_chunk_slices,
    span_coverage_mask,
    build_list_array,
    concat_ranges,
    rolling_hashes,
    build_struct_array,
)
from shelfsight.operators.joins import skew_join
from shelfsight.sources.shared import materialize_as_parquet

WINDOW_WORDS = 50
# A second hash assigns each window to a bucket. Both hash and bucket must match, so more buckets also add hash bits.
BUCKET_BASE = 0xD6E8FEB86659FD93
WINDOW_BUCKET_SCHEMA = (
    "bucket int, known boolean, hashes array<bigint>, doc_ids array<bigint>"
)
TRIMMED_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept_text string"


def _window_counts(words: Words, width: int) -> np.ndarray:
    return np.maximum(words.counts - width + 1, 0)


def _bucket_window_hashes(
    doc_ids: np.ndarray, texts: pa.Array, width: int, n_buckets: int
) -> pa.RecordBatch:
    """Pack a chunk's window hashes into arrays by bucket, which takes half the space of one row per window.

    Each hash is sent to its own bucket once, with its smallest document ID in the chunk. Occurrences in later documents
    are flagged as ``known`` repeats and partitioned by document instead, so a passage that appears in every document
    does not cause skew.
    """
    words = Words.of(texts)
    word_hashes = words.hashes()
    starts = concat_ranges(words.firsts, _window_counts(words, width))
    hashes = rolling_hashes(word_hashes, starts, starts + width).view(np.int64)
    window_doc_ids = doc_ids[words.owners[starts]]
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse, window_doc_ids)
    is_repeat = window_doc_ids > min_doc_ids[inverse]
    representatives = np.empty(len(unique_hashes), np.int64)
    representatives[inverse[~is_repeat]] = np.flatnonzero(~is_repeat)

    bucket_hashes = rolling_hashes(word_hashes, starts, starts + width, BUCKET_BASE)
    bucket_hashes[is_repeat] = window_doc_ids[is_repeat].view(np.uint64) * BUCKET_BASE
    routing_keys = 2 * ((bucket_hashes >> 32) % n_buckets).astype(np.int32) + is_repeat
    output_indices = np.concatenate(
        (np.sort(representatives), np.flatnonzero(is_repeat))
    )
    output_indices = output_indices[
        np.argsort(routing_keys[output_indices], kind="stable")
    ]
    unique_keys, sizes = np.unique(routing_keys[output_indices], return_counts=True)
    list_columns = {
        "hashes": build_list_array(hashes[output_indices], sizes),
        "doc_ids": build_list_array(window_doc_ids[output_indices], sizes),
    }
    return pa.record_batch(
        {"bucket": unique_keys // 2, "known": unique_keys % 2 == 1, **list_columns}
    )


def find_repeated_windows(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each ``doc_id`` with windows that also occur under a smaller ID, with their hashes in ``repeats``."""
    n_buckets = get_shuffle_partitions(docs.sparkSession)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield _bucket_window_hashes(
                    batch["doc_id"][chunk].to_numpy(),
                    batch["text"][chunk],
                    window_words,
                    n_buckets,
                )

    # A window's bucket depends on its chunk, so a retried task must process its rows in the same order.
    sorted_docs = (
        docs.select(doc_id(), text_or_empty())
        .dropna()
        .sortWithinPartitions("doc_id", "text")
    )
    hashed = sorted_docs.mapInArrow(hash_batches, WINDOW_BUCKET_SCHEMA)
    exploded = F.inline(F.arrays_zip("hashes", "doc_ids")).alias("hash", "doc_id")
    windows = hashed.repartitionById(n_buckets, "bucket").select(
        "bucket", "known", exploded
    )
    with_first_doc = windows.withColumn(
        "first", F.min("doc_id").over(Window.partitionBy("hash", "bucket"))
    )
    repeats = with_first_doc.where(F.col("known") | (F.col("doc_id") > F.col("first")))
    return repeats.groupBy("doc_id").agg(F.collect_set("hash").alias("repeats"))


def _remove_repeated_windows(
    texts: pa.Array, repeats: pa.ListArray, width: int
) -> pa.StructArray:
    words = Words.of(texts)
    has_repeats = repeats.is_valid().to_numpy(zero_copy_only=False)
    window_counts = _window_counts(words, width) * has_repeats
    starts = concat_ranges(words.firsts, window_counts)
    hashes = rolling_hashes(words.hashes(), starts, starts + width).view(np.int64)
    is_repeat = np.zeros(len(starts), bool)
    for row, end in zip(
        np.flatnonzero(has_repeats), np.cumsum(window_counts[has_repeats])
    ):
        doc_slice = slice(end - window_counts[row], end)
        is_repeat[doc_slice] = np.isin(
            hashes[doc_slice], repeats[row].values.to_numpy()
        )
    is_removed = span_coverage_mask(
        starts[is_repeat], starts[is_repeat] + width, len(words)
    )

    continues_interval = np.zeros(len(words) + 1, bool)
    continues_interval[1:-1] = (
        is_removed[1:] & is_removed[:-1] & (words.owners[1:] == words.owners[:-1])
    )
    interval_starts = np.flatnonzero(is_removed & ~continues_interval[:-1])
    interval_ends = np.flatnonzero(is_removed & ~continues_interval[1:])
    doc_offsets = words.firsts[words.owners[interval_starts]]
    intervals = build_struct_array(
        start=interval_starts - doc_offsets, end=interval_ends + 1 - doc_offsets
    )
    n_removed = words.totals(is_removed)
    return build_struct_array(
        n_words=words.counts,
        n_removed=n_removed,
        removed=build_list_array(
            intervals, np.bincount(words.owners[interval_starts], minlength=len(texts))
        ),
        kept_text=pc.binary_join(
            build_list_array(
                words.vocabulary.take(words.codes[~is_removed]),
                words.counts - n_removed,
            ),
            " ",
        ),
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the maximal intervals, as
    0-based word positions with an exclusive end) and ``kept_text`` (the remaining words, joined by single spaces).
    Windows are matched against the original input, not the deduplicated text.

    A null text has no words, and no words are removed from a text shorter than one window. Long texts are not
    truncated. Rows with the same ID are never deduplicated against each other, so duplicate rows get identical results.
    Rows with a null ID are excluded from matching and keep all their words. Other columns are ignored, and empty input
    returns no rows.
    """
    with staging(docs.sparkSession):
        repeats = materialize_as_parquet(find_repeated_windows(docs, window_words))
    docs_with_repeats = skew_join(
        docs.select(doc_id(), text_or_empty()), repeats, "doc_id", "left"
    )
    remove_repeats_udf = chunked_udf(
        partial(_remove_repeated_windows, width=window_words), TRIMMED_SCHEMA
    )
    return docs_with_repeats.select(
        "doc_id", remove_repeats_udf("text", "repeats").alias("trimmed")
    ).select("doc_id", "trimmed.*")
