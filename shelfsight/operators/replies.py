"""Validation of raw language model replies. Invalid replies are flagged and never raise an exception."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight import schemas
from shelfsight.functions import json_values
from shelfsight.functions.json_values import (
    as_text,
    as_texts,
    nullify_json_null,
    build_variant_schema,
    with_json_object,
)
from shelfsight.functions.numbers import normalize_rating
from shelfsight.operators.extraction import increment_retry_counts, with_status
from shelfsight.operators.insights import format_recommendation
from shelfsight.operators.joins import skew_join
from shelfsight.schemas import (
    DEMAND_METRICS,
    OBSERVATION_COLUMNS,
    OBSERVATIONS,
    SCHEMAS,
)

EXTRACT_TASK = "extract"
LABEL_TASK = "label"
INSIGHT_TASK = "insight"

# Parser for each column type. A timestamp in the reply is only validated as a string, then overwritten.
_PARSERS_BY_TYPE = {
    schemas.STRING: as_text,
    schemas.TIMESTAMP: as_text,
    schemas.STRING_ARRAY: as_texts,
    schemas.LONG: json_values.as_whole,
    schemas.DOUBLE: json_values.as_real,
    schemas.BOOLEAN: json_values.as_flag,
}


def filter_by_task(replies: DataFrame, task: str) -> DataFrame:
    return replies.where(F.col("task") == task)


def merge_part_replies(
    part_replies: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Merge the replies for each ``part`` of a long text into one ``reply_json`` and ``error`` per key.

    Each field takes its first non-null value in part order, except that ``is_bestseller`` is true if it is true in
    any part. If any part's reply is malformed, the merged ``reply_json`` is null.
    """

    def merge_field(name: str) -> Column:
        value = nullify_json_null(F.col("answer")[name])
        sort_key = (
            F.struct(~json_values.as_flag(value), "part")
            if name == "is_bestseller"
            else F.col("part")
        )
        return F.concat(
            F.lit(f'"{name}":'),
            F.min_by(F.to_json(value), F.when(value.isNotNull(), sort_key)),
        )

    merged_json = F.concat(
        F.lit("{"), F.concat_ws(",", *map(merge_field, fields)), F.lit("}")
    )
    grouped = with_json_object(
        part_replies, "answer", "reply_json", build_variant_schema(fields)
    ).groupBy(key)
    return grouped.agg(
        F.when(F.every(F.isnotnull("answer")), merged_json).alias("reply_json"),
        F.min("error").alias("error"),
    )


def _parse_extractions(replies: DataFrame) -> DataFrame:
    """Add the parsed ``core`` record and ``sidecar`` demand metrics; each is null unless its JSON is well formed."""
    with_core = with_json_object(
        replies, "core", "reply_json", build_variant_schema(OBSERVATION_COLUMNS)
    )
    return with_json_object(
        with_core, "sidecar", "metrics_json", build_variant_schema(DEMAND_METRICS)
    )


def _coalesce_core_and_sidecar(name: str) -> Column:
    """Return the core value, falling back to the sidecar for null demand metrics. 0 and false are not missing."""
    core_value = nullify_json_null(F.col("core")[name])
    return (
        F.coalesce(core_value, nullify_json_null(F.col("sidecar")[name]))
        if name in DEMAND_METRICS
        else core_value
    )


def validate_extractions(replies: DataFrame) -> DataFrame:
    """Add the typed book fields merged from core and sidecar, the ``bad_fields`` and a rejection ``reason``."""
    typed_columns = {
        field.name: _PARSERS_BY_TYPE[field.dataType](
            _coalesce_core_and_sidecar(field.name)
        )
        for field in SCHEMAS[OBSERVATIONS]
    }
    is_malformed = F.isnull("core") | F.isnull("sidecar")
    parse_failures = [
        F.when(
            ~is_malformed
            & _coalesce_core_and_sidecar(name).isNotNull()
            & F.isnull(name),
            name,
        )
        for name in sorted(typed_columns)
    ]
    reason = (
        F.when(is_malformed, "bad_json")
        .when(F.size("bad_fields") > 0, "invalid")
        .when(F.isnull("title"), "no_title")
    )
    return (
        _parse_extractions(replies)
        .withColumns(typed_columns)
        .withColumn("bad_fields", F.array_compact(F.array(*parse_failures)))
        .withColumns(
            {"reason": reason, "rating_score": normalize_rating(F.col("rating_score"))}
        )
        .drop("core", "sidecar", "extracted_at")
    )


def extraction_outcomes(replies: DataFrame, url_states: DataFrame) -> DataFrame:
    """Return the outcome and observation of each extraction reply, continuing from its URL's current retry count."""
    records = validate_extractions(replies).withColumns(
        {"url": F.col("subject"), "extracted_at": F.col("replied_at")}
    )
    attempts = skew_join(
        records, url_states.select("url", "domain", "retry_count"), "url", "left"
    )
    return increment_retry_counts(with_status(attempts, OBSERVATION_COLUMNS))


def metric_discrepancies(replies: DataFrame) -> DataFrame:
    """Return the demand metrics whose core and sidecar values are both non-null and differ."""
    value_pairs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.to_json(nullify_json_null(F.col("core")[name])).alias("core_value"),
            F.to_json(nullify_json_null(F.col("sidecar")[name])).alias("sidecar_value"),
        )
        for name in DEMAND_METRICS
    ]
    core_value = F.col("core_value")
    sidecar_value = F.col("sidecar_value")
    return (
        _parse_extractions(replies)
        .select(
            "reply_id", F.col("subject").alias("url"), F.inline(F.array(*value_pairs))
        )
        .where(
            F.when(
                core_value != sidecar_value,
                json_values.normalize_json_tokens(core_value)
                != json_values.normalize_json_tokens(sidecar_value),
            )
        )
        .select("reply_id", "field_name", "url", core_value, sidecar_value)
    )


def sidecar_yield(replies: DataFrame) -> DataFrame:
    """Count the well-formed replies that take each demand metric from the core, from the sidecar or from neither."""
    sources = [
        F.when(nullify_json_null(F.col("core")[name]).isNotNull(), "core")
        .when(_coalesce_core_and_sidecar(name).isNotNull(), "sidecar")
        .alias(name)
        for name in DEMAND_METRICS
    ]
    well_formed = _parse_extractions(replies).dropna(subset=["core", "sidecar"])
    metrics = well_formed.select(*sources).unpivot(
        [], list(DEMAND_METRICS), "field_name", "source"
    )
    return metrics.groupBy("field_name").agg(
        F.count_if(F.col("source") == "core").alias("from_core"),
        F.count_if(F.col("source") == "sidecar").alias("from_sidecar"),
        F.count_if(F.isnull("source")).alias("missing"),
    )


def validate_labels(replies: DataFrame) -> DataFrame:
    """Add ``udc_code``, ``udc_name`` and a rejection ``reason``. Codes are not checked against the taxonomy."""
    parsed = with_json_object(
        replies, "label", "reply_json", build_variant_schema(["udc_code", "udc_name"])
    )
    typed = parsed.withColumns(
        {name: as_text(F.col("label")[name]) for name in ("udc_code", "udc_name")}
    )
    reason = (
        F.when(F.isnull("label"), "bad_json")
        .when(F.isnull("udc_code") | (F.col("udc_code") == ""), "no_code")
        .when(
            F.isnull("udc_name")
            & nullify_json_null(F.col("label.udc_name")).isNotNull(),
            "invalid",
        )
    )
    return typed.withColumn("reason", reason).drop("label")


def earliest_valid_labels(
    backlog: DataFrame, validated_replies: DataFrame
) -> DataFrame:
    """Return each backlog book's earliest valid label reply, since a labelled book is never resubmitted."""
    nulls_last = F.isnull("replied_at").alias("undated")
    earliest = F.min(
        F.struct(nulls_last, "replied_at", "reply_id", "udc_code", "udc_name")
    )
    earliest_labels = (
        validated_replies.where(F.isnull("reason"))
        .groupBy(F.col("subject").alias("title"))
        .agg(earliest.alias("first"))
    )
    labelled_books = backlog.join(earliest_labels, "title")
    return labelled_books.select(
        "book_id", "title", "first.reply_id", "first.udc_code", "first.udc_name"
    )


def _reply_uuid() -> Column:
    """Build a deterministic, name-based UUID for the reply, so that a retried task produces the same id."""
    digest = F.md5(F.concat_ws(":", "reply_id", "reply_json"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def validate_insights(replies: DataFrame) -> DataFrame:
    """Add ``targets``, the report columns and a rejection ``reason``. Rejected replies get null in the other columns."""
    schema = build_variant_schema(
        ["micro_trends", "top_acquisition_targets", "strategic_reasoning"]
    )
    typed = with_json_object(replies, "advice", "reply_json", schema).withColumns(
        {
            "trends": as_text(F.col("advice.micro_trends")),
            "targets": as_texts(F.col("advice.top_acquisition_targets")),
            "reasoning": as_text(F.col("advice.strategic_reasoning")),
        }
    )
    reason = (
        F.when(F.isnull("advice"), "bad_json")
        .when(
            F.isnull("trends") | F.isnull("targets") | F.isnull("reasoning"), "invalid"
        )
        .when(F.size("targets") == 0, "no_targets")
    )
    report_columns = {
        "targets": F.col("targets"),
        "trending_categories": F.col("trends"),
        "business_recommendation": format_recommendation(
            F.col("targets"), F.col("reasoning")
        ),
        "analyzed_at": F.col("replied_at"),
        "insight_id": _reply_uuid(),
    }
    output_columns = {
        name: F.when(F.isnull("reason"), value)
        for name, value in report_columns.items()
    }
    return (
        typed.withColumn("reason", reason)
        .withColumns(output_columns)
        .drop("advice", "trends", "reasoning")
    )
