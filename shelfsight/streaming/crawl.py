"""Streaming crawl jobs: link discovery, queue maintenance, the extraction worker and activity monitoring."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsight.jobs.extraction import RESULT_SCHEMA, ExtractionBatch, Extractor
from shelfsight.jobs.harvest import (
    HARVESTED_LINKS,
    HARVESTED_LINKS_SCHEMA,
    load_seeds,
    queue_links,
)
from shelfsight.operators.frontier import (
    ACTIVITY_KEYS,
    EVENT_COLUMNS,
    merge_activity_counts,
    hourly_activity,
    latest_events,
)
from shelfsight.operators.joins import semi_join
from shelfsight.operators.listings import discover_product_links
from shelfsight.schemas import FRONTIER, LISTING_PAGES, SCHEMAS, UNVISITED, table_schema
from shelfsight.sources.shared import scratch_space
from shelfsight.sources.tables import DatePartitionedLog
from shelfsight.sources.warehouse import Warehouse
from shelfsight.streaming.feed import Feed, batch_name, computed_once


def stream_listing_links(
    warehouse: Warehouse, feed: Feed, sites: DataFrame
) -> DataFrame:
    """Enqueue product links from incoming listing pages, and return all links harvested so far."""
    seeds = load_seeds(warehouse, sites)

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        queue_links(
            warehouse,
            discover_product_links(seeds, pages),
            batch_name("listings", batch_id),
        )

    feed.run(
        warehouse,
        "listings",
        feed.read(warehouse.spark, SCHEMAS[LISTING_PAGES]),
        process_batch,
    )
    return warehouse.log(HARVESTED_LINKS, HARVESTED_LINKS_SCHEMA).read()


def _latest_url_states(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the latest event of each URL updated by a micro-batch, flagged ``removed`` if the URL is not pending."""
    states = latest_events(feed.read(warehouse.spark, SCHEMAS[FRONTIER]))
    return states.withColumn("removed", ~F.col("status").eqNullSafe(UNVISITED))


def maintain_queue(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Merge incoming frontier events into the crawl queue table, and return the queue."""
    changes = _latest_url_states(warehouse, feed).select(
        "url", "domain", "retry_count", "removed"
    )
    queue = warehouse.keyed("crawl_queue", changes.drop("removed").schema, ["url"])
    feed.run(warehouse, "queue", changes, computed_once(queue.merge))
    return queue.read()


def process_queue(
    warehouse: Warehouse,
    feed: Feed,
    extractor: Extractor,
    clock: Callable[[], datetime],
) -> DataFrame:
    """Run extraction on a URL once for each incoming event that makes it pending.

    Only the feed determines which URLs are pending; claims and outcomes are written to the warehouse. Returns the
    result for every URL whose latest event in the feed marks it as pending.
    """
    schema = StructType(
        [*RESULT_SCHEMA, *table_schema(event=SCHEMAS[FRONTIER].toNullable())]
    )
    processed_urls = warehouse.keyed("served_urls", schema, ["url"])

    def process_batch(states: DataFrame, batch_id: int) -> None:
        if processed_urls.last_version() == batch_id:
            return
        pending = states.where(~F.col("removed")).withColumn(
            "event", F.struct(*EVENT_COLUMNS)
        )
        unprocessed = pending.join(
            processed_urls.read(pending), ["url", "event"], "left_anti"
        )
        results = ExtractionBatch(
            warehouse, clock(), batch_name("worker", batch_id)
        ).serve(unprocessed, extractor)
        upserts = results.join(unprocessed.select("url", "event", "removed"), "url")
        deletes = states.where("removed").select("url", "removed")
        # Merge last, so that a retried batch sees the same unprocessed URLs.
        processed_urls.merge(
            upserts.unionByName(deletes, allowMissingColumns=True), batch_id
        )

    feed.run(
        warehouse,
        "worker",
        _latest_url_states(warehouse, feed),
        computed_once(process_batch),
    )
    return processed_urls.read().drop("domain", "event")


def maintain_hourly_activity(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Maintain and return hourly counts of deduplicated events per shop.

    Duplicates can arrive arbitrarily late, so no watermark could bound the state of a streaming ``dropDuplicates``.
    Distinct events are stored in a date-partitioned table instead, and each batch reads only the partitions it needs.
    """
    events = feed.read(warehouse.spark, SCHEMAS[FRONTIER]).where(
        F.isnotnull("discovered_at")
    )
    event_log = DatePartitionedLog(
        warehouse.root / "events_by_day", events.schema, "discovered_at"
    )
    activity = warehouse.keyed(
        "crawl_activity", hourly_activity(events).schema, ACTIVITY_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        name = batch_name("activity", batch_id)
        prior_events = semi_join(
            event_log.read_days_of(batch_df, before=name),
            batch_df,
            ["discovered_at", "url"],
        )
        flagged = batch_df.withColumn("known", F.lit(False)).union(
            prior_events.withColumn("known", F.lit(True))
        )
        with scratch_space(warehouse.spark) as materialize:
            new_events = materialize(
                flagged.groupBy(*EVENT_COLUMNS)
                .agg(F.max("known").alias("known"))
                .where(~F.col("known"))
            )
            event_log.append(new_events, name)
            counts = hourly_activity(new_events)
            activity.merge(
                merge_activity_counts(counts, activity.read(counts)), batch_id
            )

    feed.run(warehouse, "activity", events, process_batch)
    return activity.read()
