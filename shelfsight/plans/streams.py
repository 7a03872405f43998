"""Queries that stream all available files of an input table and return the stored result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsight.jobs.extraction import rule_extractor
from shelfsight.plans.trial import RUN_AT, create_sandbox
from shelfsight.schemas import (
    FRONTIER,
    LEDGER,
    LISTING_PAGES,
    OBSERVATIONS,
    PRODUCT_PAGES,
    RULE_TERMS,
    SITES,
)
from shelfsight.sources.folder import TableFolder
from shelfsight.streaming import crawl, market
from shelfsight.streaming.feed import Feed


def _table_feed(inputs: TableFolder, table: str) -> Feed:
    return Feed(inputs.location(table).path)


def stream_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue product links as listing pages arrive."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return crawl.stream_listing_links(
        warehouse, _table_feed(inputs, LISTING_PAGES), inputs.read(SITES)
    )


def stream_pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the crawl queue as frontier events arrive."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return crawl.maintain_queue(warehouse, _table_feed(inputs, FRONTIER))


def stream_extract(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the extraction worker on incoming frontier events until the queue is empty."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    extractor = rule_extractor(
        inputs.read_spread(PRODUCT_PAGES), inputs.read(RULE_TERMS)
    )
    return crawl.process_queue(
        warehouse, _table_feed(inputs, FRONTIER), extractor, lambda: run_at
    )


def stream_crawl_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of queued, claimed, visited and failed URLs per shop."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return crawl.maintain_hourly_activity(warehouse, _table_feed(inputs, FRONTIER))


def stream_categorize(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Label each book once, as its observations arrive."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return market.label_new_books(
        warehouse,
        _table_feed(inputs, OBSERVATIONS),
        inputs.read(RULE_TERMS),
        lambda: run_at,
    )


def stream_discount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the discount alerts as price observations arrive."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return market.maintain_discount_alerts(warehouse, _table_feed(inputs, OBSERVATIONS))


def stream_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update ownership as purchases and returns arrive."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return market.maintain_ownership(warehouse, _table_feed(inputs, LEDGER))
