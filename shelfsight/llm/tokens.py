"""Batch tokenization with a pretrained tokenizer, for use inside Spark tasks."""

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfsight.llm.words import counts_to_offsets, concat_ranges

# The character that represents a leading space in a byte-level vocabulary.
SPACE_MARK = "Ġ"
CLAUSE_MARKS = b".,;:!?"
# A space followed by Latin or Cyrillic letters. The byte-level regex never splits such a word.
PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
WORDS_PER_CALL = 24


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    counts = np.fromiter(map(len, encodings), np.int64, len(encodings))
    return (
        np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings),
            "<u4",
            counts.sum(),
        ),
        counts,
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts only where the byte-level regex is guaranteed to split them too.

    Return the dictionary-encoded segments and each text's offset into them.
    """
    text_bytes = b"".join(texts.cast(pa.large_binary()).to_pylist())
    text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    padded = np.frombuffer(b"\0\0" + text_bytes, np.uint8)
    before_previous = padded[:-2]
    previous = padded[1:-1]
    current = padded[2:]
    # Match ASCII and Latin-1 letters, excluding the multiplication and division signs in the same UTF-8 block.
    after_letter = ((previous | 32) - ord("a") < 26) | (before_previous == 0xC3) & (
        previous & 0xDF != 0x97
    )
    after_visible_char = after_letter | (previous - ord("!") <= ord("~") - ord("!"))
    is_punctuation = np.isin(
        current, np.frombuffer(CLAUSE_MARKS, np.uint8), kind="sort"
    )
    is_boundary = np.append(
        after_visible_char & (current == ord(" ")) | after_letter & is_punctuation, True
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text_bytes)
    )
    return segments.dictionary_encode(), np.searchsorted(offsets, text_offsets)


class Encoder:
    """Encodes texts with a tokenizer loaded from JSON, without truncation, padding or special tokens.

    Byte-level tokenizers never merge across words, so each distinct word in a chunk is encoded only once. This gives
    the same token ids as encoding whole texts, which is the fallback for all other tokenizers.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already uses every core, so disable the tokenizer's own parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.whole.no_truncation()
        self.whole.no_padding()
        pre_tokenizer = self.whole.pre_tokenizer
        added_tokens = self.whole.get_added_tokens_decoder().values()
        vocabulary = self.whole.get_vocab(with_added_tokens=False)
        self.by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.whole.normalizer is None
            and all(
                re.fullmatch(r"<[\w|/]+>", token.content)
                and not (token.lstrip or token.rstrip)
                for token in added_tokens
            )
            and not any(
                re.search(f"[A-Za-z]{SPACE_MARK}", token)
                for token in vocabulary
                if SPACE_MARK in token[1:]
            )
        )
        self.unsplit = Tokenizer(self.whole.model)
        self.unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.word_openers = [
            token_id
            for token, token_id in vocabulary.items()
            if token.startswith(SPACE_MARK)
        ]

    def _encode_distinct(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each segment's start offset and token count."""
        is_plain = pc.match_substring_regex(segments, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        strings = segments.to_numpy(zero_copy_only=False)
        words = strings[is_plain].tolist()
        batches = [
            "".join(words[i : i + WORDS_PER_CALL])
            for i in range(0, len(words), WORDS_PER_CALL)
        ]
        word_ids, _ = _encode(self.unsplit, batches)
        other_ids, other_counts = _encode(self.whole, strings[~is_plain].tolist())
        starts, counts = np.empty((2, len(segments)), np.int64)
        starts[is_plain] = np.flatnonzero(np.isin(word_ids, self.word_openers))
        counts[is_plain] = np.diff(starts[is_plain], append=len(word_ids))
        starts[~is_plain], counts[~is_plain] = (
            len(word_ids) + counts_to_offsets(other_counts)[:-1],
            other_counts,
        )
        return np.concatenate((word_ids, other_ids)), starts, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_word:
            return _encode(self.whole, texts.to_pylist())
        segments, text_offsets = _pretokenize(texts)
        token_ids, starts, counts = self._encode_distinct(segments.dictionary)
        indices = segments.indices.to_numpy()
        return token_ids[concat_ranges(starts[indices], counts[indices])], np.diff(
            counts_to_offsets(counts[indices])[text_offsets]
        )
