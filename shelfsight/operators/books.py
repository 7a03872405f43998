"""Deduplicate the observation log to one current record per book, keyed by exact title."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.times import instant
from shelfsight.operators.ranking import latest_per_key
from shelfsight.schemas import BOOK_FIELDS, OBSERVATION_COLUMNS

# Prefer the latest observation, then the higher price. The other columns only break ties deterministically.
_PRIMARY_ORDER_COLUMNS = ("extracted_at", "current_price_vnd")
RECENCY_ORDER = (
    *_PRIMARY_ORDER_COLUMNS,
    *[name for name in BOOK_FIELDS if name not in ("title", *_PRIMARY_ORDER_COLUMNS)],
)

# Defaults shown in reports in place of nulls.
PLACEHOLDERS = {
    "author": "Unknown Author",
    "publisher": "Unknown Publisher",
    "publish_date": "Unknown Date",
    "cover_type": "Unknown Type",
    "page_count": 0,
    "standard_price_vnd": 0,
    "current_price_vnd": 0,
}


def latest_observations(
    observations: DataFrame,
    columns: Sequence[str] = OBSERVATION_COLUMNS,
    **extra_aggs: Column
) -> DataFrame:
    """Return ``columns`` from each title's latest observation, plus ``extra_aggs`` over all of its observations.

    Tie-breakers after the last requested column cannot affect the result, so they are not read.
    """
    num_order_columns = max(
        (RECENCY_ORDER.index(name) + 1 for name in columns if name != "title"),
        default=0,
    )
    aggregates = [value.alias(name) for name, value in extra_aggs.items()]
    valid_observations = observations.where(F.isnotnull("title"))
    return latest_per_key(
        valid_observations, ["title"], RECENCY_ORDER[:num_order_columns], *aggregates
    ).select(*columns, *extra_aggs)


def fill_placeholders(books: DataFrame) -> DataFrame:
    return books.withColumns(
        {
            name: _coalesce_placeholder(F.col(name), name)
            for name in books.columns
            if name in PLACEHOLDERS
        }
    )


def _coalesce_placeholder(value: Column, name: str) -> Column:
    return (
        F.coalesce(value, F.lit(PLACEHOLDERS[name])) if name in PLACEHOLDERS else value
    )


def clean_books(
    observations: DataFrame, columns: Sequence[str] = OBSERVATION_COLUMNS
) -> DataFrame:
    """Return each title's latest observation, filling nulls with placeholders rather than older values."""
    return fill_placeholders(latest_observations(observations, columns))


def get_book_upserts(batch: DataFrame, current: DataFrame) -> DataFrame:
    """Return the batch observations to upsert, with ``change_kind`` set to ``inserted`` or ``updated``.

    ``current`` must not have placeholders filled in, because a null price sorts below a price of 0.
    """
    existing = current.select("title", F.struct(*RECENCY_ORDER).alias("stored"))
    return (
        latest_observations(batch)
        .join(existing, "title", "left")
        .where(F.isnull("stored") | (F.struct(*RECENCY_ORDER) > F.col("stored")))
        .select(
            *OBSERVATION_COLUMNS,
            F.when(F.isnull("stored"), "inserted")
            .otherwise("updated")
            .alias("change_kind")
        )
    )


def catalog_changes(observations: DataFrame, since: datetime) -> DataFrame:
    """Return books that are new or differ from their state before ``since``, computing both states in one pass."""
    is_before_cutoff = F.isnull("extracted_at") | (
        F.col("extracted_at") < instant(since)
    )
    states = fill_placeholders(
        latest_observations(
            observations, old=F.max(F.when(is_before_cutoff, F.struct(*RECENCY_ORDER)))
        )
    )
    is_existing = F.isnotnull("old")
    old_values = {
        name: _coalesce_placeholder(F.col("old")[name], name)
        for name in sorted(BOOK_FIELDS)
        if name != "title"
    }
    changed_fields = [
        F.when(is_existing & ~value.eqNullSafe(F.col(name)), name)
        for name, value in old_values.items()
    ]
    return states.select(
        "title",
        F.when(is_existing, "changed").otherwise("new").alias("change_kind"),
        F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
        F.when(is_existing, old_values["current_price_vnd"]).alias("old_price_vnd"),
        F.col("current_price_vnd").alias("new_price_vnd"),
    ).where((F.col("change_kind") == "new") | (F.size("changed_fields") > 0))
