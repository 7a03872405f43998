"""Maintenance jobs for the crawl frontier."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.operators.frontier import frontier_state, build_requeue_events
from shelfsight.schemas import FRONTIER, URL_STATUSES
from shelfsight.sources.shared import materialize
from shelfsight.sources.warehouse import Warehouse

FRONTIER_STATE = "frontier_state"


def requeue_stale_claims(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Requeue URLs whose worker never reported a result, and return the new events."""
    events = materialize(build_requeue_events(warehouse.read(FRONTIER), run_at))
    warehouse.log(FRONTIER).append(events)
    return events


def compact_frontier(warehouse: Warehouse) -> DataFrame:
    """Publish a snapshot of each URL's current state, partitioned by status, without modifying the event log.

    Rows with an invalid or null status go to the ``OTHER`` partition and keep their original status value.
    """
    status_group = F.when(
        F.col("status").isin(*URL_STATUSES), F.col("status")
    ).otherwise("OTHER")
    state = frontier_state(warehouse.read(FRONTIER)).withColumn(
        "status_group", status_group
    )
    releases = warehouse.releases(FRONTIER_STATE)
    with releases.publish() as release:
        release.write(FRONTIER_STATE, state, partition_by="status_group")
    return releases.current().read(FRONTIER_STATE, state.schema).drop("status_group")
