"""Vectorised work on the words of many texts at once, for use inside tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# A task works on about this much text at a time, or on one longer text, however large its Arrow batches are.
CHUNK_BYTES = 2 * 1024 * 1024
ROLLING_BASE = 0x9E3779B97F4A7C15


def iter_chunk_slices(texts: pa.Array, budget: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut the rows into consecutive runs of about ``budget`` bytes. No text is divided."""
    filled = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // budget
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
    return (slice(*ends) for ends in pairwise(cuts))


def chunked_udf(
    function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that applies ``function`` chunk by chunk. Its first argument is a text that is never null."""

    def over_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(column[part] for column in columns))
                for part in iter_chunk_slices(columns[0])
            ]
        )

    return F.arrow_udf(over_chunks, returns)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``counts`` numbers from each of ``starts``, end to end."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in the union of the spans. No two spans may have the same start."""
    reach = np.zeros(size, np.int64)
    reach[starts] = ends
    return np.maximum.accumulate(reach) > np.arange(size)


def string_hashes(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = ROLLING_BASE
) -> np.ndarray:
    """Rabin-Karp hashes of ``values[start:end]``: polynomials in an odd ``base`` modulo 2^64.

    Each is the difference of two prefix hashes, shifted back to position zero, so its cost is independent of its width.
    """
    prefixes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefixes[1:])
    return (prefixes[ends] - prefixes[starts]) * _powers(
        pow(base, -1, 2**64), len(prefixes)
    )[starts]


@dataclass(frozen=True)
class Words:
    """The words of some texts, end to end. Word ``i`` is ``vocabulary[codes[i]]`` and lies in text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at runs of ASCII white space."""
        lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        pieces = lists.flatten()
        is_word = pc.greater(pc.binary_length(pieces), 0)
        encoded = pieces.filter(is_word).dictionary_encode()
        owners = pc.list_parent_indices(lists).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            owners,
            np.bincount(owners, minlength=len(texts)),
        )

    def __len__(self) -> int:
        return len(self.codes)

    @property
    def firsts(self) -> np.ndarray:
        """The position of each text's first word."""
        return counts_to_offsets(self.counts)[:-1]

    def hashes(self) -> np.ndarray:
        return string_hashes(self.vocabulary)[self.codes]

    def totals(self, per_word: np.ndarray) -> np.ndarray:
        """Sum whole numbers by text."""
        return np.bincount(self.owners, per_word, len(self.counts)).astype(np.int64)
