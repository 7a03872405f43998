"""Link discovery: extract product URLs from listing pages using the site configuration, and enqueue them."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfsight.functions.times import format_run_timestamp
from shelfsight.operators.listings import discover_product_links
from shelfsight.operators.sites import validate_sites, site_seeds
from shelfsight.schemas import FRONTIER, SCHEMAS, STRING, LONG, table_schema
from shelfsight.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Queue events plus their lineage (source site and fetch), which the frontier does not store.
HARVESTED_LINKS = "harvested_links"
HARVESTED_LINKS_SCHEMA = StructType(
    [*table_schema(site_name=STRING, fetch_id=LONG), *SCHEMAS[FRONTIER]]
)
UNUSABLE_SITES = "unusable_sites"
UNUSABLE_SITES_SCHEMA = table_schema(site_name=STRING, problem=STRING)


def load_seeds(warehouse: Warehouse, sites: DataFrame) -> DataFrame:
    """Return the seed URLs of valid sites. Invalid sites are skipped and recorded once per site and problem."""
    validated = validate_sites(sites)
    error_log = warehouse.log(UNUSABLE_SITES, UNUSABLE_SITES_SCHEMA)
    invalid_sites = validated.select(UNUSABLE_SITES_SCHEMA.names).dropna(
        subset="problem"
    )
    if invalid_count := invalid_sites.count():
        error_log.append(invalid_sites.subtract(error_log.read()))
        logger.warning(
            "Skipping %d unusable sites, which are listed in %s",
            invalid_count,
            error_log.location.path,
        )
    return site_seeds(validated)


def queue_links(warehouse: Warehouse, links: DataFrame, batch_id: str) -> DataFrame:
    """Enqueue discovered links. Known URLs are included because recrawling a page builds its price history."""
    links = warehouse.log(HARVESTED_LINKS, HARVESTED_LINKS_SCHEMA).append(
        links, batch_id
    )
    warehouse.log(FRONTIER).append(links, batch_id)
    return links


def harvest(
    warehouse: Warehouse, sites: DataFrame, pages: DataFrame, run_at: datetime
) -> DataFrame:
    """Run link discovery once per run timestamp and return the enqueued links.

    Fetches that already yielded links for a site are skipped. The rest are retried in case the link rule was fixed.
    """
    link_log = warehouse.log(HARVESTED_LINKS, HARVESTED_LINKS_SCHEMA)
    links = discover_product_links(
        load_seeds(warehouse, sites),
        pages,
        link_log.read() if link_log.batches() else None,
    )
    return queue_links(warehouse, links, f"harvest-{format_run_timestamp(run_at)}")
