"""Detect PII with a character-level BiLSTM-CRF in addition to regex rules.

The tagger is trained on labelled spans, which the rules can supply as weak labels, and scans every text in full using
overlapping windows. Each window is decoded, and those containing a span are then merged: every character takes its
emission scores from the window in which it has context on both sides, and a single Viterbi pass over the concatenated
scores of adjacent windows determines the spans, so window boundaries never split or duplicate a span.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.corpus import bounded_sample, doc_id, text_or_empty
from shelfsight.llm.pii_examples import (
    WINDOW_CHARS,
    encode_symbols,
    generate_training_windows,
)
from shelfsight.llm.pii_rules import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    is_plausible,
    rule_spans,
)
from shelfsight.llm.staging import staging
from shelfsight.llm.tagger import (
    TRAINING_STEPS,
    Tagger,
    compute_emissions,
    may_contain_span,
    train,
    viterbi,
)
from shelfsight.llm.words import chunked_udf, counts_to_offsets, build_struct_array

MAX_TRAINING_ROWS = 3000
MAX_TRAINING_WINDOWS = 20_000
# Each window tags STRIDE characters, with MARGIN characters of context on either side.
STRIDE, MARGIN = 320, 24
WINDOW_BATCH_SIZE = 1024
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SpanModel:
    kinds: Sequence[str]
    tagger: Tagger

    def _live_scores(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of windows that may contain a span, and their concatenated scores without the margins."""
        window_indices, trimmed_scores = [], []
        for batch in np.array_split(
            np.arange(len(windows)), -(-len(windows) // WINDOW_BATCH_SIZE)
        ):
            scores = compute_emissions(
                self.tagger, np.ascontiguousarray(windows[batch].T)
            )
            is_candidate = may_contain_span(scores, self.tagger.transitions)
            window_indices.append(batch[is_candidate])
            trimmed_scores.append(
                scores[MARGIN:-MARGIN, :, is_candidate]
                .transpose(2, 0, 1)
                .reshape(-1, scores.shape[1])
            )
        return np.concatenate(window_indices), np.concatenate(trimmed_scores)

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield the text index and span of each prediction."""
        lengths = pc.utf8_length(texts).to_numpy()
        # Align and pad each text to window boundaries so that its result does not depend on adjacent texts.
        padded_lengths = -(-(lengths + MARGIN) // STRIDE) * STRIDE
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        padded = b"".join(
            raw + b" " * pad_length
            for raw, pad_length in zip(raw_texts, (padded_lengths - lengths).tolist())
        )
        symbols = np.pad(encode_symbols(padded), MARGIN, constant_values=ord(" "))
        window_indices, scores = self._live_scores(
            sliding_window_view(symbols, STRIDE + 2 * MARGIN)[::STRIDE]
        )

        text_offsets = counts_to_offsets(padded_lengths)
        run_starts = np.flatnonzero(
            (np.diff(window_indices, prepend=-2) > 1)
            | np.isin(window_indices * STRIDE, text_offsets)
        )
        tags = viterbi(
            scores,
            np.diff(run_starts, append=len(window_indices)) * STRIDE,
            self.tagger.transitions,
        )
        kind_ids = (tags + 1) // 2
        is_boundary = (tags % 2 == 1) | (np.diff(kind_ids, prepend=0) != 0)
        is_boundary[run_starts * STRIDE] = True
        boundaries = np.flatnonzero(is_boundary)
        for boundary, width in zip(
            boundaries.tolist(), np.diff(boundaries, append=len(tags)).tolist()
        ):
            if kind_ids[boundary]:
                position = (
                    window_indices[boundary // STRIDE] * STRIDE + boundary % STRIDE
                )
                row = np.searchsorted(text_offsets, position, "right") - 1
                start = position - text_offsets[row]
                if start < lengths[row]:
                    yield row, (
                        self.kinds[kind_ids[boundary] - 1],
                        int(start),
                        int(min(start + width, lengths[row])),
                    )


def _find_rule_spans_batch(texts: pa.Array) -> list[list[Span]]:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        rule_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, prefilter_mask)
    ]


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Return each ``text`` with the ``spans`` matched by the rules, as weak labels for an unlabelled corpus."""
    spans_udf = chunked_udf(
        lambda texts: pa.array(_find_rule_spans_batch(texts), ARROW_SPANS_TYPE),
        SPANS_TYPE,
    )
    return docs.select(text_or_empty()).withColumn("spans", spans_udf("text"))


def train_span_model(
    labelled: DataFrame,
    kinds: Sequence[str] = KINDS,
    max_rows: int = MAX_TRAINING_ROWS,
    max_windows: int = MAX_TRAINING_WINDOWS,
    steps: int = TRAINING_STEPS,
) -> SpanModel | None:
    """Train on at most ``max_windows`` short windows from at most ``max_rows`` texts, both sampled by hash.

    ``labelled`` has a ``text`` and its ``spans`` (kind, start, end). Null texts are treated as empty. Spans that are
    null, out of bounds or of a kind not in ``kinds`` are ignored. Returns ``None`` for empty input.
    """

    def extract_windows(texts: pa.Array, spans: pa.Array) -> pa.Array:
        to_tuple = itemgetter("kind", "start", "end")
        spans_per_text = [
            [to_tuple(span) for span in text_spans or () if span]
            for text_spans in spans.to_pylist()
        ]
        windows = [
            list(generate_training_windows(text, text_spans, kinds))
            for text, text_spans in zip(texts.to_pylist(), spans_per_text)
        ]
        return pa.array(windows, pa.list_(pa.binary()))

    with staging(labelled.sparkSession) as materialize:
        sample = bounded_sample(
            labelled.select(text_or_empty(), "spans"), max_rows, "text"
        )
        windows = materialize(
            sample.select(
                F.explode(
                    chunked_udf(extract_windows, "array<binary>")("text", "spans")
                ).alias("window")
            )
        )
        sampled_windows = (
            bounded_sample(windows, max_windows, "window")
            .toArrow()["window"]
            .to_pylist()
        )
    if not sampled_windows:
        return None
    symbols, tags = (
        np.frombuffer(b"".join(sampled_windows), np.uint8)
        .reshape(-1, 2, WINDOW_CHARS)
        .transpose(1, 2, 0)
    )
    return SpanModel(kinds, train(symbols, tags, 2 * len(kinds) + 1, steps))


def _detect_pii_spans(texts: pa.Array, model: SpanModel | None) -> pa.StructArray:
    rule_matches = _find_rule_spans_batch(texts)
    model_matches = [[] for _ in range(len(texts))]
    for row, spans in groupby(model.spans(texts) if model else (), key=itemgetter(0)):
        text = texts[row].as_py()
        rule_mask = np.zeros(len(text), bool)
        for _, start, end in rule_matches[row]:
            rule_mask[start:end] = True
        non_overlapping = (
            span for _, span in spans if not rule_mask[span[1] : span[2]].any()
        )
        model_matches[row] = [
            (kind, start, end)
            for kind, start, end in non_overlapping
            if is_plausible(kind, text[start:end])
        ]
    return build_struct_array(
        rule_spans=pa.array(rule_matches, ARROW_SPANS_TYPE),
        model_spans=pa.array(model_matches, ARROW_SPANS_TYPE),
    )


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Detect PII and return one row per input row: ``doc_id``, ``rule_spans`` and any additional ``model_spans``.

    A span has a ``kind``, ``start`` and exclusive ``end``, in code points. Model spans are reported only if they do
    not overlap a rule span and pass validation for their kind, such as the Luhn check for card numbers.

    A null or empty text has no spans, and long texts are not truncated. Null and duplicate ids are passed through
    unchanged. Other columns are ignored, and empty input returns no rows.
    """
    detect_udf = chunked_udf(
        partial(_detect_pii_spans, model=model),
        f"rule_spans {SPANS_TYPE}, model_spans {SPANS_TYPE}",
    )
    return docs.select(doc_id(), detect_udf(text_or_empty()).alias("found")).select(
        "doc_id", "found.*"
    )
