"""Checkout job: convert the checkbox grid selection into new ledger events."""

from datetime import datetime

from pyspark.sql import DataFrame

from shelfsight.functions.times import instant
from shelfsight.market import Market
from shelfsight.operators.ledger import checkout_actions
from shelfsight.schemas import LEDGER
from shelfsight.sources.warehouse import Warehouse


def commit_checkout(
    warehouse: Warehouse, selection_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Atomically append the purchases and returns implied by the selection, and return the appended rows."""
    actions_df = checkout_actions(selection_df, Market(warehouse).owned())
    return warehouse.log(LEDGER).append(
        actions_df.withColumn("action_at", instant(run_at))
    )
