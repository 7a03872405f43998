"""Ingest extraction, classification and analysis results from externally collected model replies.

Rejected replies are written to a quarantine table with their rejection reason and raw text, and never fail a run.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsight.functions.times import instant
from shelfsight.jobs.categorization import store_labels
from shelfsight.market import Market
from shelfsight.operators import replies as checks
from shelfsight.operators.extraction import OUTCOME_COLUMNS
from shelfsight.operators.frontier import latest_events, build_status_events
from shelfsight.schemas import (
    FRONTIER,
    INSIGHTS,
    MODEL_REPLIES,
    OBSERVATION_COLUMNS,
    OBSERVATIONS,
    SCHEMAS,
    STRING,
    table_schema,
)
from shelfsight.sources.shared import materialize
from shelfsight.sources.warehouse import Warehouse

QUARANTINE_TABLE = "rejected_replies"
QUARANTINE_SCHEMA = StructType([*SCHEMAS[MODEL_REPLIES], *table_schema(reason=STRING)])


def _quarantine_rejected(warehouse: Warehouse, validated: DataFrame) -> None:
    table = warehouse.log(QUARANTINE_TABLE, QUARANTINE_SCHEMA)
    table.append(
        validated.where(F.isnotnull("reason")).join(
            table.read(), "reply_id", "left_anti"
        )
    )


def _ingest_idempotently(
    warehouse: Warehouse,
    table_name: str,
    validated: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
) -> DataFrame:
    """Append the validation results of new replies, then call ``write_batch`` to update the downstream tables.

    The previous batch is replayed first, which completes an interrupted run and is otherwise a no-op.
    """
    result_log = warehouse.log(table_name, validated.schema)
    batch_ids = result_log.batches()
    if batch_ids:
        write_batch(result_log.read_batch(batch_ids[-1]), batch_ids[-1])
    batch_id = f"{table_name}-{len(batch_ids):010d}"
    new_results = result_log.append(
        validated.join(result_log.read(), "reply_id", "left_anti"), batch_id
    )
    write_batch(new_results, batch_id)
    return new_results


def ingest_extractions(
    warehouse: Warehouse, replies: DataFrame, run_at: datetime
) -> DataFrame:
    """Append an observation for each valid new extraction reply, and a URL status event at the reply timestamp."""

    def write_batch(outcomes: DataFrame, batch_id: str) -> None:
        warehouse.log(OBSERVATIONS).append(outcomes.where(F.isnull("reason")), batch_id)
        event_time = F.coalesce("replied_at", instant(run_at))
        warehouse.log(FRONTIER).append(
            build_status_events(
                outcomes.where(F.isnotnull("url")), F.col("status"), event_time
            ),
            batch_id,
        )
        _quarantine_rejected(warehouse, outcomes)

    url_states = latest_events(warehouse.read(FRONTIER))
    validated = checks.extraction_outcomes(
        checks.filter_by_task(replies, checks.EXTRACT_TASK), url_states
    )
    new_results = _ingest_idempotently(
        warehouse, "extraction_replies", validated, write_batch
    )
    return new_results.select("reply_id", *OUTCOME_COLUMNS, *OBSERVATION_COLUMNS)


def ingest_labels(
    warehouse: Warehouse, replies: DataFrame, run_at: datetime
) -> DataFrame:
    """Label each backlog book from its earliest valid reply and return the new labels."""
    validated = materialize(
        checks.validate_labels(checks.filter_by_task(replies, checks.LABEL_TASK))
    )
    _quarantine_rejected(warehouse, validated)
    return store_labels(
        warehouse,
        checks.earliest_valid_labels(Market(warehouse).backlog(), validated),
        run_at,
    )


def ingest_insights(warehouse: Warehouse, replies: DataFrame) -> DataFrame:
    """Store each valid new strategy reply as a report, and return all new replies with an ``accepted`` flag."""

    def write_batch(reports: DataFrame, batch_id: str) -> None:
        warehouse.log(INSIGHTS).append(reports.where(F.isnull("reason")), batch_id)
        _quarantine_rejected(warehouse, reports)

    validated = checks.validate_insights(
        checks.filter_by_task(replies, checks.INSIGHT_TASK)
    )
    new_results = _ingest_idempotently(
        warehouse, "insight_replies", validated, write_batch
    )
    return new_results.select(
        "reply_id", F.isnull("reason").alias("accepted"), *SCHEMAS[INSIGHTS].names
    )
