"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Documents are split into pieces no longer than a sequence. Planning only needs the histogram of piece lengths, which has
at most one row per length. Each piece is then assigned to a slot by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.corpus import doc_id, text_or_empty
from shelfsight.llm.running import with_exclusive_running_total
from shelfsight.llm.tokens import Encoder
from shelfsight.llm.words import iter_chunk_slices, counts_to_offsets, concat_ranges
from shelfsight.sources.shared import materialize_as_parquet

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 0
TOKEN_ID_BYTES = 4
# Each distinct word is encoded once per chunk, so larger chunks avoid more repeated work.
ENCODING_CHUNK_BYTES = 4 * 1024 * 1024
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class Placement(NamedTuple):
    """Assignment of ``count`` equal-length pieces, starting at ``first_rank``, to consecutive sequences at one offset."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign pieces in descending length order to the shortest packs that fit them, opening new packs as needed.

    Packs with the same pattern are consecutive sequences and are tracked as one heap entry with a count. Each length
    splits or opens at most one such pattern, so any corpus needs fewer than ``capacity`` squared placements.
    """
    pack_heap: list[tuple[int, int, int]] = []
    placements, num_sequences = [], 0
    for length in sorted(histogram, reverse=True):
        num_placed = 0
        while remaining := histogram[length] - num_placed:
            if pack_heap and pack_heap[0][0] + length <= capacity:
                used_tokens, first_sequence, num_packs = heapq.heappop(pack_heap)
            else:
                # Open only as many packs as the remaining pieces need; one per piece would leave short ones unpacked.
                used_tokens = 0
                first_sequence = num_sequences
                num_packs = -(-remaining // (capacity // length))
                num_sequences += num_packs
            num_assigned = min(num_packs, remaining)
            placements.append(
                Placement(length, num_placed, num_assigned, first_sequence, used_tokens)
            )
            num_placed += num_assigned
            heapq.heappush(
                pack_heap, (used_tokens + length, first_sequence, num_assigned)
            )
            if num_assigned < num_packs:
                heapq.heappush(
                    pack_heap,
                    (
                        used_tokens,
                        first_sequence + num_assigned,
                        num_packs - num_assigned,
                    ),
                )
    return placements


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    token_counts: np.ndarray,
    capacity: int,
    end_id: int,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
    doc_lengths = token_counts + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    byte_offsets = (TOKEN_ID_BYTES * counts_to_offsets(lengths)).astype(np.int32)
    packed_ids = pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
    )
    span_columns = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_lengths[doc_indices],
    }
    return pa.record_batch(
        {"doc_id": doc_ids.take(doc_indices), **span_columns, "ids": packed_ids}
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32 values). The
    tokenizer's JSON file is read on the driver and broadcast to the executors.

    A null or empty text produces one piece containing only the end id. Every row is tokenized, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            for chunk in iter_chunk_slices(batch["text"], ENCODING_CHUNK_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][chunk],
                    *encoder.encode(batch["text"][chunk]),
                    capacity,
                    end_id,
                )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces so that each sequence is filled contiguously from offset 0.

    Only ``doc_id``, ``start`` and ``length`` are required. Other columns are passed through, so drop ``ids`` first if
    only the layout is needed. Duplicate pieces, such as those from a duplicate document, each get their own slot.
    """
    pieces = materialize_as_parquet(pieces)
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    if not set(histogram) <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    placements = shortest_pack_first(histogram, capacity)

    # Bin each length's ranks into as many bands as it has placements, so a piece only joins placements near its rank.
    placement_counts = Counter(placement.length for placement in placements)
    band_widths = [
        -(-histogram.get(length, 1) // placement_counts.get(length, 1))
        for length in range(capacity + 1)
    ]
    banded_placements = [
        placement._asdict() | {"band": band}
        for placement in placements
        for band_width in [band_widths[placement.length]]
        for band in range(
            placement.first_rank // band_width,
            (placement.first_rank + placement.count - 1) // band_width + 1,
        )
    ]
    schema = pa.schema(dict.fromkeys([*Placement._fields, "band"], pa.int64()))
    placements_df = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(banded_placements, schema)
    )

    keyed = pieces.select(F.struct("*").alias("piece"), "length")
    ranked = with_exclusive_running_total(
        keyed, "rank", F.lit(1), "length", F.xxhash64("piece.doc_id", "piece.start")
    )
    band_width = F.get(
        F.from_json(F.lit(str(band_widths)), "array<bigint>"),
        F.col("length").cast("int"),
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    candidates = ranked.withColumn("band", F.floor(F.col("rank") / band_width)).join(
        F.broadcast(placements_df), ["length", "band"]
    )
    matched = candidates.where((relative_rank >= 0) & (relative_rank < F.col("count")))
    piece = (
        F.col("piece")
        .withField("sequence_id", F.col("first_sequence") + relative_rank)
        .withField("offset", F.col("offset"))
    )
    return matched.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(
    placed_pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pad_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``capacity``, the unpadded ``length`` and the ordered ``pieces``."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_parts.alias("parts")
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        TOKEN_ID_BYTES * capacity,
        F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )
    pieces = F.transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select(
        "sequence_id", "length", padded_ids.alias("ids"), pieces.alias("pieces")
    )
