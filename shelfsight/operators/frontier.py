"""The crawl frontier: an append-only event log in which a URL's latest event is its current state."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.times import HOUR, instant, seconds_between, utc_hour
from shelfsight.operators.ranking import latest_per_key
from shelfsight.operators.timeline import with_neighbours
from shelfsight.schemas import (
    FAILED,
    FRONTIER,
    IN_PROGRESS,
    SCHEMAS,
    UNVISITED,
    URL_STATUSES,
    VISITED,
)

EVENT_COLUMNS = tuple(SCHEMAS[FRONTIER].names)
ACTIVITY_KEYS = ("domain", "hour_start")
_COUNTED_STATUSES = {
    "queued": UNVISITED,
    "claimed": IN_PROGRESS,
    "visited": VISITED,
    "failed": FAILED,
}
ACTIVITY_COUNTS = (*_COUNTED_STATUSES, "other")


def _status_rank() -> Column:
    """Return the 1-based position of the status in the URL lifecycle, or 0 if it is unknown or null."""
    return F.coalesce(
        F.array_position(F.lit(list(URL_STATUSES)), F.col("status")), F.lit(0)
    )


def latest_events(frontier: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the latest event for each URL, plus ``extra_aggs`` over all of its events."""
    order_by = [
        "discovered_at",
        "stage",
        "retry_count",
        "domain",
        "status",
        "last_visited_at",
    ]
    aggregates = [expr.alias(name) for name, expr in extra_aggs.items()]
    # Spark's fast prefix sort compares only a key's first eight bytes, which all URLs share, so put the hash first.
    events = frontier.withColumns(
        {"stage": _status_rank(), "url_hash": F.xxhash64("url")}
    )
    return latest_per_key(events, ["url_hash", "url"], order_by, *aggregates).select(
        *EVENT_COLUMNS, *extra_aggs
    )


def frontier_state(frontier: DataFrame) -> DataFrame:
    return latest_events(
        frontier, event_count=F.count("*"), first_seen_at=F.min("discovered_at")
    )


def pending_urls(frontier: DataFrame) -> DataFrame:
    """Return the queued URLs. The status filter must follow deduplication, or finished URLs would reappear."""
    return (
        latest_events(frontier)
        .where(F.col("status") == UNVISITED)
        .select("url", "domain", "retry_count")
    )


def build_queue_events(
    urls: DataFrame, event_time: Column, retry_count: Column
) -> DataFrame:
    """Build enqueue events from rows with a ``url`` and ``domain`` by adding the remaining event columns."""
    return urls.withColumns(
        {
            "status": F.lit(UNVISITED),
            "discovered_at": event_time,
            "last_visited_at": F.lit(None).cast("timestamp"),
            "retry_count": retry_count.cast("bigint"),
        }
    )


def build_status_events(
    urls: DataFrame, status: Column, event_time: Column
) -> DataFrame:
    """Build the events that record a worker's claim or outcome for each URL."""
    updates = {
        "status": status,
        "discovered_at": event_time,
        "last_visited_at": event_time,
    }
    return urls.withColumns(updates).fillna({"retry_count": 0}).select(*EVENT_COLUMNS)


def build_requeue_events(
    frontier: DataFrame, run_at: datetime, claim_timeout: timedelta = HOUR
) -> DataFrame:
    """Build events that requeue URLs whose claim is older than ``claim_timeout`` or has no timestamp."""
    claims = latest_events(frontier).where(F.col("status") == IN_PROGRESS)
    claims = claims.withColumn("claimed_at", F.col("discovered_at"))
    stale_claims = claims.where(
        F.isnull("claimed_at") | (F.col("claimed_at") < instant(run_at - claim_timeout))
    )
    return build_queue_events(
        stale_claims, instant(run_at), F.coalesce("retry_count", F.lit(0))
    )


def crawl_attempts(frontier: DataFrame) -> DataFrame:
    """Return one row per claim, with its queue wait time, processing time and outcome."""
    valid_events = frontier.where(
        F.col("status").isin(*URL_STATUSES) & F.isnotnull("discovered_at")
    )
    events = (
        valid_events.select("url", F.col("discovered_at").alias("at"), "status")
        .distinct()
        .withColumn("stage", _status_rank())
    )
    is_finished = F.col("following.status").isin(FAILED, VISITED)
    return (
        with_neighbours(events, "url", "at", tie_breaks=["stage"])
        .where(F.col("status") == IN_PROGRESS)
        .select(
            "url",
            F.col("at").alias("claimed_at"),
            F.when(is_finished, F.col("following.status"))
            .otherwise("UNFINISHED")
            .alias("outcome"),
            F.when(
                F.col("previous.status") == UNVISITED,
                seconds_between("previous.at", "at"),
            ).alias("wait_seconds"),
            F.when(is_finished, seconds_between("at", "following.at")).alias(
                "work_seconds"
            ),
        )
    )


def _with_failure_rate(activity: DataFrame) -> DataFrame:
    return activity.withColumn(
        "failure_rate", F.try_divide("failed", F.col("visited") + F.col("failed"))
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Count timestamped events by status for each domain and UTC hour."""
    grouped = events.groupBy(
        F.coalesce("domain", F.lit("unknown")).alias("domain"),
        utc_hour("discovered_at").alias("hour_start"),
    )
    counts = [
        F.count_if(F.col("status") == status).alias(name)
        for name, status in _COUNTED_STATUSES.items()
    ]
    return _with_failure_rate(
        grouped.agg(*counts, F.count_if(_status_rank() == 0).alias("other"))
    )


def merge_activity_counts(
    new_activity: DataFrame, existing_activity: DataFrame
) -> DataFrame:
    """Return updated totals for each domain and hour in ``new_activity``, adding any existing counts."""
    existing_counts = existing_activity.select(
        *ACTIVITY_KEYS, F.struct(*ACTIVITY_COUNTS).alias("so_far")
    )
    joined = new_activity.join(existing_counts, list(ACTIVITY_KEYS), "left")
    totals = [
        (F.col(name) + F.coalesce(F.col("so_far")[name], F.lit(0))).alias(name)
        for name in ACTIVITY_COUNTS
    ]
    return _with_failure_rate(joined.select(*ACTIVITY_KEYS, *totals))
