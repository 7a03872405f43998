"""Streaming jobs over book observations and the purchase ledger: labels, discount alerts and ownership."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.times import instant
from shelfsight.operators.books import clean_books
from shelfsight.operators.catalog import (
    required_book_columns,
    prefilter_labels,
    master_catalog,
)
from shelfsight.operators.ledger import ownership
from shelfsight.operators.prices import ALERT_COLUMNS, discounts
from shelfsight.operators.subjects import classify_observations
from shelfsight.schemas import (
    CATEGORIES,
    TIMESTAMP,
    LEDGER,
    OBSERVATIONS,
    DOUBLE,
    SCHEMAS,
    STRING,
    LONG,
    table_schema,
)
from shelfsight.sources.warehouse import Warehouse
from shelfsight.streaming.feed import Feed, batch_name, computed_once

ALERT_SCHEMA = table_schema(
    title=STRING,
    author_name=STRING,
    category=STRING,
    standard_price_vnd=LONG,
    current_price_vnd=LONG,
    savings_vnd=LONG,
    discount_percentage=DOUBLE,
    deal_spotted_at=TIMESTAMP,
)


def label_new_books(
    warehouse: Warehouse, feed: Feed, terms_df: DataFrame, clock: Callable[[], datetime]
) -> DataFrame:
    """Label each book once, in the first micro-batch where it can be classified, and return the streamed labels."""
    observations_df = feed.read(warehouse.spark, SCHEMAS[OBSERVATIONS]).select(
        "title", "overview"
    )
    label_log = warehouse.log(
        "streamed_labels", SCHEMAS[CATEGORIES].toNullable().add("title", "string")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = batch_name("labels", batch_id)
        labels_df = classify_observations(
            batch_df, prefilter_labels(warehouse.read(CATEGORIES), batch_df), terms_df
        )
        stored_df = label_log.append(
            labels_df.withColumn("categorized_at", instant(clock())), batch_key
        )
        warehouse.log(CATEGORIES).append(stored_df, batch_key)

    feed.run(warehouse, "labels", observations_df, write_batch)
    return label_log.read().select("book_id", "title", "udc_code", "udc_name")


def maintain_discount_alerts(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Upsert and delete discount alerts as observations arrive, and return the active alerts.

    The streaming state holds each title's current observation, excluding long text columns. An alert shows the
    book's label as of the title's last observation.
    """
    books_df = clean_books(
        feed.read(warehouse.spark, SCHEMAS[OBSERVATIONS]),
        required_book_columns(ALERT_COLUMNS),
    )
    alerts_table = warehouse.keyed("standing_alerts", ALERT_SCHEMA, ["title"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        catalog_df = master_catalog(
            batch_df,
            prefilter_labels(warehouse.read(CATEGORIES), batch_df),
            ALERT_COLUMNS,
        )
        alerts_table.merge(
            discounts(catalog_df).withColumn("removed", ~F.col("is_deal")), batch_id
        )

    feed.run(warehouse, "discounts", books_df, computed_once(merge_batch))
    return alerts_table.read()


def maintain_ownership(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Upsert each title's latest action as ledger rows arrive, and return the table. Ownership never expires."""
    updates_df = ownership(feed.read(warehouse.spark, SCHEMAS[LEDGER]))
    ownership_table = warehouse.keyed("ownership", updates_df.schema, ["title"])
    feed.run(warehouse, "ownership", updates_df, computed_once(ownership_table.merge))
    return ownership_table.read()
