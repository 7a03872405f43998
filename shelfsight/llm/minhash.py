"""Shingle sets and their tensored MinHash keys, for use inside tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfsight.llm.words import (
    ROLLING_BASE,
    Words,
    build_list_array,
    counts_to_offsets,
    concat_ranges,
    rolling_hashes,
    build_struct_array,
)

PARITY_WORDS = 16


@dataclass(frozen=True)
class TensoredBands:
    """Two collections of ``width`` half keys, each made of ``rows`` minhashes.

    Every pairing of a left half with a right half is the key of one table. The defaults get 400 tables of six rows
    from 120 minhashes instead of 2,400.
    """

    width: int = 20
    rows: int = 3
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """The chance that two sets of this Jaccard similarity share no table key."""
        return 1 - (1 - (1 - similarity**self.rows) ** self.width) ** 2

    def half_keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Per set, its left and then its right half keys. Those of an empty set are zero."""
        draws = np.random.default_rng(self.seed).integers(
            2**32, size=(2 * self.width, self.rows, 2), dtype=np.uint32
        )
        values = (shingles >> 32).astype(np.uint32)
        firsts = counts_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        keys = np.zeros((len(sizes), len(draws)), np.uint64)
        for half, permutations in enumerate(draws):
            key = np.full(len(firsts), half + 1, np.uint64)
            for factor, shift in permutations:
                np.multiply(values, factor | 1, out=permuted)
                permuted += shift
                key = key * ROLLING_BASE + np.minimum.reduceat(permuted, firsts)
            keys[sizes > 0, half] = key
        return keys.view(np.int64)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    repeated = values[1:] == values[:-1]
    return np.delete(values, np.flatnonzero(repeated)) if repeated.any() else values


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct 64-bit hashes of its shingles. A text of fewer words is one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    spans = np.minimum(words.counts, width)
    counts = (words.counts - spans + 1) * (words.counts > 0)
    starts = concat_ranges(words.firsts, counts)
    hashes = rolling_hashes(
        words.hashes(), starts, starts + np.repeat(spans, counts)
    ).view(np.int64)
    return [
        _deduplicate_sorted(own) for own in np.split(hashes, np.cumsum(counts))[:-1]
    ]


def _concatenate_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.empty(0, np.int64), *sets]), np.fromiter(
        map(len, sets), np.int64
    )


def full_sets(texts: pa.Array, width: int) -> pa.StructArray:
    """Per text, its whole set, and a ``parity`` bitmap in which every shingle has flipped one bit."""
    shingles, sizes = _concatenate_sets(_build_shingle_sets(texts, width))
    parity = np.zeros(len(sizes) * PARITY_WORDS, np.int64)
    cells = (
        np.repeat(np.arange(len(sizes)) * PARITY_WORDS, sizes)
        + (shingles >> 38) % PARITY_WORDS
    )
    np.bitwise_xor.at(parity, cells, 1 << (shingles >> 32 & 63))
    bitmaps = build_list_array(parity, np.full(len(sizes), PARITY_WORDS))
    return build_struct_array(
        size=sizes, shingles=build_list_array(shingles, sizes), parity=bitmaps
    )


def sketches(texts: pa.Array, width: int, bands: TensoredBands) -> pa.StructArray:
    """Per text, the size of its set, a 128-bit ``fingerprint`` of the whole set, and its half keys."""
    sets = _build_shingle_sets(texts, width)
    shingles, sizes = _concatenate_sets(sets)
    return build_struct_array(
        n_shingles=sizes,
        fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        halves=build_list_array(
            bands.half_keys(shingles, sizes).ravel(),
            np.full(len(sets), 2 * bands.width),
        ),
    )
