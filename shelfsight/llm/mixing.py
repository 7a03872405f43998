"""Mix data sources according to weights that vary during training, using only DataFrame functions.

A schedule gives each ``source`` its ``weights`` at evenly spaced points from the start of training to the end, with
linear interpolation in between. The area under that curve determines the source's word budget. The cumulative area
acts as a CDF, and inverting it gives each document's position in training. Documents are then replicated and sorted by
position to produce the training stream.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.llm.corpus import (
    WORD_PATTERN,
    document_key,
    fingerprint,
    deduplicate_by_key,
)
from shelfsight.llm.parking import ADDRESS_COLUMNS, fetched, parked
from shelfsight.llm.running import with_exclusive_running_total
from shelfsight.llm.staging import staging
from shelfsight.operators.joins import skew_join
from shelfsight.sources.shared import Materializer, materialize_as_parquet

MAX_EPOCHS = 3
# Curves with areas 1, 2 and 3: the mix starts close to uniform and ends strongly skewed.
SHARPENING_CURVES = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))
LAST_EPOCH_FILL_PASSES = 2
# The stream contains full texts, so a high compression ratio is worth the cost.
STREAM_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Curriculum:
    """A materialized training mix.

    ``entries`` has one row per input row: a unique ``entry`` id, ``doc_id``, ``source``, ``size``, ``source_size``
    and ``target``. ``stream`` has one row per copy: its ``step`` in training order (consecutive from 0), its
    ``position`` from 0 to 1, its ``entry`` and the input row as the struct ``row``.
    """

    entries: DataFrame
    stream: DataFrame


def word_count(text_col: str) -> Column:
    return F.zeroifnull(F.regexp_count(text_col, F.lit(WORD_PATTERN))).cast("long")


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def build_round_robin_schedule(
    docs: DataFrame, curves: Sequence[Sequence[float]] = SHARPENING_CURVES
) -> DataFrame:
    """Assign ``curves`` round-robin to the sources, sorted in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    curve_array = F.array(
        *[F.lit([float(weight) for weight in curve]) for curve in curves]
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weights", F.get(curve_array, source_index % len(curves)))
    )


def _area_under_curve(weights: Column, num_segments: Column) -> Column:
    """Integrate the first ``num_segments`` unit-width segments of a curve with the trapezoidal rule."""
    knots = F.slice(weights, 1, num_segments + 1)
    return (
        F.aggregate(knots, F.lit(0.0), lambda acc, weight: acc + weight)
        - (knots[0] + F.get(knots, num_segments)) / 2
    )


def _inverse_cdf(weights: Column, quantile: Column) -> Column:
    """Return the position from 0 to 1 at which the cumulative area reaches the fraction ``quantile`` of the total."""
    num_segments = F.size(weights) - 1
    target_area = quantile * _area_under_curve(weights, num_segments)
    full_segments = F.size(
        F.filter(
            F.sequence(F.lit(1), num_segments),
            lambda end: _area_under_curve(weights, end) < target_area,
        )
    )
    segment = F.least(full_segments, num_segments - 1)
    remaining_area = target_area - _area_under_curve(weights, segment)
    intercept = F.get(weights, segment)
    slope = F.get(weights, segment + 1) - intercept
    # Solve intercept * x + slope * x^2 / 2 = remaining_area, in a form that also holds when the slope is 0.
    segment_offset = F.try_divide(
        2 * remaining_area,
        intercept
        + F.sqrt(
            F.greatest(intercept * intercept + 2 * slope * remaining_area, F.lit(0.0))
        ),
    )
    return (segment + F.least(F.zeroifnull(segment_offset), F.lit(1.0))) / num_segments


def _normalize_curves(schedule: DataFrame) -> DataFrame:
    """Return one curve of at least two points per source. Null and negative weights are treated as 0."""
    clamped = F.transform(
        F.col("weights").cast("array<double>"),
        lambda weight: F.greatest(weight, F.lit(0.0)),
    )
    weights = F.when(F.size(clamped) == 1, F.concat(clamped, clamped)).when(
        F.size(clamped) > 1, clamped
    )
    return schedule.groupBy(_null_safe_source_key()).agg(
        F.max(weights).alias("weights")
    )


def _allocate_source_budgets(
    doc_sizes: DataFrame, schedule: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, cap each source at ``max_epochs`` times its size and redistribute the excess.

    This is water-filling: sources reach their cap in order of size / weight. Assuming that exactly the preceding
    sources are capped gives each source a candidate level (words per unit of weight). The true level is the maximum of
    these, so no iteration is needed. The unpartitioned windows only process one row per source.
    """
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(_normalize_curves(schedule), "origin", "left")
    )
    num_segments = F.size("weights") - 1
    weight = F.when(
        F.isnotnull("weights"),
        _area_under_curve(F.col("weights"), num_segments) / num_segments,
    ).otherwise(0.0)
    size = F.col("source_size")
    sources = sources.withColumn("weight", weight)
    sort_keys = [F.try_divide(size, "weight"), F.col("origin")]
    prefix_window = Window.orderBy(*map(F.asc_nulls_last, sort_keys)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = Window.orderBy(*map(F.desc_nulls_first, sort_keys)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    size_before = F.sum(size).over(prefix_window) - size
    remaining_budget = (
        budget_share * (size_before + F.sum(size).over(suffix_window))
        - max_epochs * size_before
    )
    with_level = sources.withColumn(
        "level", F.try_divide(remaining_budget, F.sum("weight").over(suffix_window))
    )
    uncapped_target = F.zeroifnull(F.max("level").over(Window.partitionBy())) * F.col(
        "weight"
    )
    return with_level.select(
        "origin",
        "weights",
        size,
        F.least(uncapped_target, max_epochs * size).alias("target"),
    )


def _sample_last_epoch(candidates: DataFrame, materialize: Materializer) -> DataFrame:
    """Sample whole documents to fill the ``gap`` of words left after the full epochs, with a ``last_offset`` for each.

    Each pass takes documents in ``draw`` order until one does not fit. That document may be very long, so the next
    pass continues with those small enough for the remaining budget. Finally, the single document whose size best
    matches the remainder is added.
    """
    size = F.col("size")
    remaining_budget = F.col("gap") - F.col("filled")
    pending = candidates.where(size > 0).withColumn("filled", F.lit(0).cast("long"))
    samples = []
    for _ in range(LAST_EPOCH_FILL_PASSES):
        eligible_size = F.when(size <= remaining_budget, size).otherwise(0)
        with_totals = with_exclusive_running_total(
            pending.where(size < 2 * remaining_budget),
            "ahead",
            eligible_size,
            "origin",
            F.col("draw"),
        )
        flagged = materialize(
            with_totals.withColumn("fits", F.col("ahead") + size <= remaining_budget)
        )
        selected = flagged.where("fits")
        samples.append(
            selected.select(
                "origin",
                "offset",
                "size",
                (F.col("filled") + F.col("ahead")).alias("last_offset"),
            )
        )
        added_words = selected.groupBy("origin").agg(F.sum(size).alias("added"))
        pending = skew_join(flagged.where("NOT fits"), added_words, "origin", "left")
        pending = pending.withColumn(
            "filled", F.col("filled") + F.zeroifnull("added")
        ).drop("added")
    closest = F.min(
        F.struct(F.abs(size - remaining_budget), "offset", "size", "filled")
    ).alias("closest")
    best_fit = pending.where(size < 2 * remaining_budget).groupBy("origin").agg(closest)
    return reduce(
        DataFrame.union,
        [
            *samples,
            best_fit.select(
                "origin", "closest.offset", "closest.size", "closest.filled"
            ),
        ],
    )


def _compute_document_sizes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the keys and word count of each row. Planning scans the result several times, so materialize it."""
    return docs.select(
        document_key(),
        _null_safe_source_key(),
        word_count("text").alias("size"),
        *extra_cols,
    )


def _build_mix_plan(
    doc_sizes: DataFrame,
    schedule: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return each input row's ``entry``, ``document`` and ``origin`` keys, sizes and copy ``positions``."""
    size = F.col("size")
    source_size = F.col("source_size")
    epochs = F.col("epochs")
    with staging(doc_sizes.sparkSession) as materialize:
        targets = materialize(
            _allocate_source_budgets(doc_sizes, schedule, budget_share, max_epochs)
        )
        randomized = doc_sizes.withColumn("draw", F.xxhash64("document", F.lit(seed)))
        with_offsets = skew_join(
            with_exclusive_running_total(
                randomized, "offset", size, "origin", F.col("draw")
            ),
            targets,
            "origin",
        )
        with_offsets = materialize(
            with_offsets.withColumn(
                "epochs", F.zeroifnull(F.floor(F.try_divide("target", source_size)))
            )
        )
        gap = (F.col("target") - epochs * source_size).alias("gap")
        last_epoch = _sample_last_epoch(
            with_offsets.select("origin", "offset", "size", "draw", gap), materialize
        )

        offsets = F.array_repeat("offset", epochs.cast("int"))
        full_epoch_starts = F.transform(
            offsets, lambda offset, epoch: epoch * source_size + offset
        )
        starts = F.array_compact(
            F.array_append(
                full_epoch_starts, epochs * source_size + F.col("last_offset")
            )
        )
        quantiles = F.transform(
            F.filter(starts, lambda _: size > 0),
            lambda start: (start + size / 2) / F.col("target"),
        )
        positions = F.transform(
            quantiles, lambda quantile: _inverse_cdf(F.col("weights"), quantile)
        ).alias("positions")
        plan = with_offsets.join(last_epoch, ["origin", "offset", "size"], "left")
        entry = F.monotonically_increasing_id().alias("entry")
        return materialize_as_parquet(
            plan.select(
                entry, "document", "origin", size, source_size, "target", positions
            )
        )


def _row_key(
    document: Column | str = "document", origin: Column | str = "origin"
) -> Column:
    """Build the deduplication key. As a string it has one type everywhere, so the group-by and join share a shuffle."""
    return F.to_json(F.struct(document, origin)).alias("key")


def _replicate_rows(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each plan ``entry`` to its deduplicated ``row`` and emit one copy per ``position``."""
    keyed_plan = plan.select(_row_key(), "entry", "positions")
    return keyed_plan.join(rows, "key").select(
        F.explode("positions").alias("position"), "entry", "row"
    )


def _sort_in_training_order(copies: DataFrame) -> DataFrame:
    doc_id = F.col("row.doc_id").cast("long")
    source = F.col("row.source").cast("string")
    return copies.orderBy(
        "position", doc_id.asc_nulls_last(), F.xxhash64("row.text"), source
    )


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is read, for a budget of ``budget_share`` times the corpus word count.

    Returns one row per input row: ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, the
    words ``taken``, ``source``, and the ``positions`` of its copies from 0 (the start of training) to 1. Documents are
    never truncated, and copy counts within a source differ by at most one. The result is deterministic.

    A null source is treated as a separate source, and a source without a curve is not sampled. A null or empty text
    has size 0 and is never sampled. Ids only seed the ordering, so rows with null or duplicate ids are handled like
    any others. Other columns are ignored, and empty input returns no rows.
    """
    words_taken = (F.col("size") * F.size("positions")).alias("taken")
    with staging(docs.sparkSession) as materialize:
        plan = _build_mix_plan(
            materialize(_compute_document_sizes(docs)),
            schedule,
            budget_share,
            max_epochs,
            seed,
        )
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        words_taken,
        "origin.source",
        "positions",
    )


def mix_documents(
    docs: DataFrame,
    schedule: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Replicate the input rows according to ``plan_mix`` and range-sort them into training order, keeping all columns.

    When the result is written, reading the files in name order gives the curriculum. Rows with the same id, text and
    source are treated as duplicates, and one of them is chosen deterministically to represent them all.
    """
    with staging(docs.sparkSession) as materialize:
        plan = _build_mix_plan(
            materialize(_compute_document_sizes(docs)),
            schedule,
            budget_share,
            max_epochs,
            seed,
        )
    unique_rows = deduplicate_by_key(
        docs, _row_key(document_key(), _null_safe_source_key())
    )
    return _sort_in_training_order(_replicate_rows(unique_rows, plan)).select("row.*")


def _with_step_numbers(stream: DataFrame) -> DataFrame:
    """Add a global row number to a table written in sorted order. The window only processes one row per file."""
    rows = stream.select(
        "*",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("step"),
    )
    running_window = Window.orderBy(F.length("file"), "file").rowsBetween(
        Window.unboundedPreceding, 0
    )
    file_offsets = (
        rows.groupBy("file")
        .count()
        .select(
            "file",
            (F.sum("count").over(running_window) - F.col("count")).alias("before"),
        )
    )
    with_offsets = rows.join(F.broadcast(file_offsets), "file")
    return with_offsets.select(
        (F.col("before") + F.col("step")).alias("step"), *stream.columns
    )


def build_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> Curriculum:
    """Materialize the output of ``mix_documents`` until the application ends, with the training step of each copy.

    Full rows are staged in a bucketed table while their addresses are deduplicated and replicated, so only the final
    sort shuffles any text.
    """
    ranked = _compute_document_sizes(docs, F.struct("*").alias("row")).withColumn(
        "rank", fingerprint(F.col("row"))
    )
    with staging(docs.sparkSession), parked(
        ranked, STREAM_COMPRESSION
    ) as bucketed_rows:
        plan = _build_mix_plan(
            bucketed_rows.select("document", "origin", "size"),
            schedule,
            budget_share,
            max_epochs,
            seed,
        )
        candidates = bucketed_rows.select(_row_key(), "rank", *ADDRESS_COLUMNS)
        addresses = deduplicate_by_key(
            candidates, F.col("key"), rank=lambda row: row["rank"]
        )
        copy_addresses = _replicate_rows(addresses, plan).select(
            "position", "entry", *[f"row.{name}" for name in ADDRESS_COLUMNS]
        )
        with fetched(copy_addresses, bucketed_rows) as copies:
            stream = materialize_as_parquet(
                _sort_in_training_order(copies.select("position", "entry", "row")),
                STREAM_COMPRESSION,
            )
    entries = plan.select(
        "entry", "document.doc_id", "origin.source", "size", "source_size", "target"
    )
    return Curriculum(entries, _with_step_numbers(stream))
