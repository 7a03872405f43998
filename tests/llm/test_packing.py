import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfsight.llm import packing, queries
from shelfsight.llm.tokens import Encoder
from tests.llm.corpora import row_multiset, create_documents_df, edge_case_documents
from tests.support import read_rows, collect_rows

FRAGMENTS = (
    *"   \n\t  \x85\x1c.,!'’×÷éßЖ😀中7_<",
    "'s",
    "'ll",
    "word",
    "Über",
    "<|endoftext|>",
)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name, by_word", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    tokenizer_json = (
        Path(queries.get_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word
    for texts in (
        [
            "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 50))
            for seed in range(4000)
        ],
        [""],
        ["a"],
    ):
        ids, counts = encoder.encode(pa.array(texts))
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == [encode_text(tokenizer, text) for text in texts]


@given(st.dictionaries(st.integers(1, 16), st.integers(1, 30)))
def test_histogram_packing_places_every_piece_once_without_gaps(histogram):
    pack_lengths = defaultdict(int)
    placed_counts = Counter()
    for (
        length,
        first_rank,
        count,
        first_sequence,
        offset,
    ) in packing.shortest_pack_first(histogram, 16):
        assert first_rank == placed_counts[length]
        assert offset == 0 or offset == min(pack_lengths.values())
        placed_counts[length] += count
        for sequence in range(first_sequence, first_sequence + count):
            assert pack_lengths[sequence] == offset <= 16 - length
            pack_lengths[sequence] += length
    assert placed_counts == histogram and sorted(pack_lengths) == list(
        range(len(pack_lengths))
    )


def test_plan_size_does_not_grow_with_the_corpus():
    histogram = {length: 10**9 + length**3 for length in range(1, 1025)}
    assert len(packing.shortest_pack_first(histogram, 1024)) < 5000


def test_query_places_every_token_once_with_little_padding(
    spark, folders, corpus_folder
):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(folders["sample"], "documents")
    ] + edge_case_documents()
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*encode_text(tokenizer, text), 0], "<u4")
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected[doc_id, start, len(piece), zlib.crc32(piece), len(ids)] += 1
    result = collect_rows(queries.sequence_packing(spark, corpus_folder(rows)))
    assert (
        row_multiset(result, "doc_id", "start", "length", "ids_crc32", "doc_tokens")
        == expected
    )

    sequences = defaultdict(list)
    for row in result:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= 1024
    assert sum(row["length"] for row in result) > 0.98 * 1024 * len(sequences)


def test_assembled_sequences_decode_to_original_texts(spark):
    rows = [
        (i, text and text[:900]) for i, (_, text, _) in enumerate(edge_case_documents())
    ]
    pieces_df = packing.tokenize_into_pieces(
        create_documents_df(spark, rows), queries.get_tokenizer_path(), capacity=64
    )
    pieces_by_doc = defaultdict(list)
    for sequence in collect_rows(
        packing.assemble_sequences(
            packing.place_pieces(pieces_df, 64), 64, pad_id=50256
        )
    ):
        ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(ids) == 64 and (ids[sequence["length"] :] == 50256).all()
        for piece in sequence["pieces"]:
            pieces_by_doc[piece["doc_id"]].append(
                (piece["start"], ids[piece["offset"] :][: piece["length"]].tolist())
            )
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    for doc_id, text in rows:
        assert tokenizer.decode(
            [token for _, ids in sorted(pieces_by_doc[doc_id]) for token in ids][:-1]
        ) == (text or "")


def test_empty_table(spark, corpus_folder):
    assert queries.sequence_packing(spark, corpus_folder([])).count() == 0
