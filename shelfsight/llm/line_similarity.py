"""Line normalization, SimHash and edit similarity, implemented as native Spark expressions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 64
# Whitespace and punctuation. Listing the characters individually lets Java match them with a single table lookup.
SEPARATOR_PATTERN = (
    r"""[ \t\x0B\f\r\xA0!"#$%\&'()*+,\-./:;<=>?@\[\\\]^_`{|}~¡«·»¿\x{2000}-\x{206F}]"""
)
# Words up to this length are mostly stop words. They get a SimHash weight of 1, and longer words a weight of 2.
SHORT_WORD_BYTES = 3
# The summed weights of this many words fit in one byte without overflowing into the sign bit.
WORDS_PER_BATCH = 63
# Edit distance takes quadratic time, so longer lines are first compared in segments of at most this many words.
SEGMENT_WORDS = 2048
# Code point range used to encode words: four hexadecimal digits each, excluding surrogates.
FIRST_SYMBOL, SYMBOLS = 0x1000, 0xC800


def normalize_line(line: Column) -> Column:
    """Lowercase the line, remove punctuation and separate its words with single spaces."""
    return F.trim(
        F.regexp_replace(
            F.lower(line), f"{SEPARATOR_PATTERN}(?:{SEPARATOR_PATTERN}+|(?<! ))", " "
        )
    )


def _counter_lsb_mask(counter_bits: int) -> int:
    return sum(1 << bit for bit in range(0, HASH_BITS, counter_bits))


def compute_simhashes(lines: DataFrame, key: str) -> DataFrame:
    """Compute the ``simhash`` of ``normal`` per unique ``key``, by weighted bitwise majority of distinct word hashes.

    The 64 counters are bit-packed so that each word costs eight additions. Within a batch of words, each sum holds
    eight 8-bit counters. When batches are combined, each sum holds two 32-bit counters, which no line can overflow.
    """
    words = lines.select(
        key, F.posexplode(F.array_distinct(F.split("normal", " "))).alias("nth", "word")
    )
    weight = F.when(F.octet_length("word") > SHORT_WORD_BYTES, 2).otherwise(1)
    batch_index = F.expr(f"nth div {WORDS_PER_BATCH}")
    hashed_words = words.withColumns(
        {"run": batch_index, "hash": F.xxhash64("word"), "weight": weight}
    )
    weighted_bits = [
        F.shiftright("hash", bit).bitwiseAND(_counter_lsb_mask(8)) * F.col("weight")
        for bit in range(8)
    ]
    narrow_sums = [
        F.sum(increment).alias(f"narrow{bit}")
        for bit, increment in enumerate(weighted_bits)
    ]
    batch_totals = hashed_words.groupBy(key, "run").agg(
        F.sum("weight").alias("weight"), *narrow_sums
    )
    wide_counters = [
        F.shiftright(f"narrow{bit % 8}", bit - bit % 8).bitwiseAND(
            0xFF * _counter_lsb_mask(32)
        )
        for bit in range(32)
    ]
    wide_sums = [
        F.sum(counters).alias(f"wide{bit}")
        for bit, counters in enumerate(wide_counters)
    ]
    # With this bias added, a counter carries into its bit 30 if and only if it holds a majority of the total weight.
    bias = (2**30 - 1 - F.shiftright(F.sum("weight"), 1)) * _counter_lsb_mask(32)
    line_totals = batch_totals.groupBy(key).agg(bias.alias("head_start"), *wide_sums)

    def set_majority_bits(simhash: Column, bit: int) -> Column:
        majority_bits = F.shiftright(
            F.col(f"wide{bit}") + F.col("head_start"), 30
        ).bitwiseAND(_counter_lsb_mask(32))
        return simhash.bitwiseOR(F.shiftleft(majority_bits, bit))

    return line_totals.select(
        key, reduce(set_majority_bits, range(32), F.lit(0)).alias("simhash")
    )


def encode_words_as_symbols(words: Column) -> Column:
    """Hash each word to one character, so that Spark's Levenshtein distance counts word-level edits."""
    hex_codes = F.transform(
        words,
        lambda word: F.hex(F.pmod(F.xxhash64(word), F.lit(SYMBOLS)) + FIRST_SYMBOL),
    )
    return F.decode(F.unhex(F.array_join(hex_codes, "")), "UTF-16BE")


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Return an array of both strings without their common prefix and suffix, which do not affect edit distance."""
    min_length = F.least(F.length(left), F.length(right))

    def common_affix_length(take_affix: Callable[[Column, Column], Column]) -> Column:
        def bisect(matched_length: Column, exponent: Column) -> Column:
            candidate_length = matched_length + F.call_function(
                "shiftleft", F.lit(1), exponent
            )
            return F.when(
                take_affix(left, candidate_length)
                == take_affix(right, candidate_length),
                candidate_length,
            ).otherwise(matched_length)

        return F.aggregate(
            F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0)), F.lit(0), bisect
        )

    def strip_affixes(affix_lengths: Column) -> Column:
        shared_length = F.least(affix_lengths[0] + affix_lengths[1], min_length)
        return F.array(
            *(
                F.substr(
                    symbols, affix_lengths[0] + 1, F.length(symbols) - shared_length
                )
                for symbols in (left, right)
            )
        )

    # Bind the affix lengths to a lambda argument so that they are evaluated only once.
    return F.transform(
        F.array(F.array(common_affix_length(F.left), common_affix_length(F.right))),
        strip_affixes,
    )[0]


def _is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether the edit distance between two strings is at most ``max_edits``.

    Long strings are first split into proportional segments. The sum of the segment distances is an upper bound, so it
    is used to accept pairs early. Pairs that it does not accept are compared in full.
    """
    n_segments = F.ceil(F.greatest(F.length(left), F.length(right)) / SEGMENT_WORDS)

    def add_segment_distance(acc: Column, segment_number: Column) -> Column:
        def get_segment(symbols: Column) -> Column:
            start, end = (
                F.floor(F.length(symbols) * boundary / n_segments).cast("int")
                for boundary in (segment_number - 1, segment_number)
            )
            return F.substr(symbols, start + 1, end - start)

        return F.when(acc > max_edits, acc).otherwise(
            acc + F.levenshtein(get_segment(left), get_segment(right))
        )

    segmented_distance = F.aggregate(
        F.sequence(F.lit(1), n_segments), F.lit(0), add_segment_distance
    )
    # With a threshold, levenshtein fills only a diagonal band of the matrix and returns -1 if the threshold is exceeded.
    is_within_threshold = (
        F.call_function("levenshtein", left, right, max_edits.cast("int")) >= 0
    )
    return ((n_segments > 1) & (segmented_distance <= max_edits)) | is_within_threshold


def max_allowed_edits(size: Column, percent: int) -> Column:
    """Return the maximum edit distance for ``percent`` similarity when the longer line has ``size`` words."""
    return F.floor(size.cast("long") * (100 - percent) / 100)


def are_similar(left: Column, right: Column, percent: int) -> Column:
    """Check whether the edit distance is at most ``100 - percent`` percent of the longer string's length."""
    max_edits = max_allowed_edits(F.greatest(F.length(left), F.length(right)), percent)
    is_within_distance = F.exists(
        F.array(_strip_common_affixes(left, right)),
        lambda stripped: _is_within_edit_distance(stripped[0], stripped[1], max_edits),
    )
    return (F.abs(F.length(left) - F.length(right)) <= max_edits) & is_within_distance
