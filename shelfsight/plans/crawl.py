"""Queries on the site configuration, the listing pages and the crawl frontier."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsight.jobs import frontier as upkeep
from shelfsight.jobs.harvest import harvest, load_seeds
from shelfsight.operators import frontier, listings, pages, sites
from shelfsight.plans.trial import RUN_AT, create_sandbox
from shelfsight.schemas import FRONTIER, LISTING_PAGES, PRODUCT_PAGES, SITES
from shelfsight.sources.folder import TableFolder


def _read_seeds_and_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = TableFolder(spark, data_dir)
    return sites.site_seeds(
        sites.validate_sites(inputs.read(SITES))
    ), inputs.read_spread(LISTING_PAGES)


def site_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seed URL of each valid site, with its selectors. Invalid sites are stored and counted."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return load_seeds(warehouse, inputs.read(SITES))


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hrefs that match each site's product link selector from the stored fetches of its seed URLs."""
    return listings.listing_links(*_read_seeds_and_pages(spark, data_dir))


def link_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links extracted per listing fetch, with sample hrefs where a selector no longer matches."""
    return listings.link_rule_report(*_read_seeds_and_pages(spark, data_dir))


def pagination_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each site's next-page links and report the pagination depth and any pages that were never fetched."""
    return listings.pagination_walk(*_read_seeds_and_pages(spark, data_dir))


def harvest_links(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the link discovery job and return the links that it queued."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return harvest(
        warehouse, inputs.read(SITES), inputs.read_spread(LISTING_PAGES), run_at
    )


def pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl queue: all URLs whose latest status is unvisited."""
    return frontier.pending_urls(TableFolder(spark, data_dir).read(FRONTIER))


def pending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pending URL to the stored fetch that extraction would read, null if it has not been fetched yet."""
    latest_fetches = pages.latest_fetch_ids(
        TableFolder(spark, data_dir).read(PRODUCT_PAGES)
    )
    return pending_urls(spark, data_dir).join(latest_fetches, "url", "left")


def frontier_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the frontier log into a table of each URL's current state, and return that table."""
    _, warehouse = create_sandbox(spark, data_dir)
    return upkeep.compact_frontier(warehouse)


def requeue_stale_claims(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Requeue URLs that were claimed over an hour ago and never completed, and return the new events."""
    _, warehouse = create_sandbox(spark, data_dir)
    return upkeep.requeue_stale_claims(warehouse, run_at)


def crawl_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extraction attempt in the frontier log, with its wait time, duration and outcome."""
    return frontier.crawl_attempts(TableFolder(spark, data_dir).read(FRONTIER))
