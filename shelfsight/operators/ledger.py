"""The append-only ledger of buys and returns: ownership, checkouts and purchase costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.operators.ranking import latest_per_key
from shelfsight.operators.timeline import as_of_join, find_consecutive_runs
from shelfsight.schemas import BUY, RETURN


def ownership(ledger: DataFrame) -> DataFrame:
    """Return each title's latest action and ownership status. On equal timestamps, a return overrides a buy."""
    return latest_per_key(
        ledger.where(F.isnotnull("title")), ["title"], ["action_at", "action"]
    ).select(
        "title",
        F.col("action").alias("last_action"),
        F.col("action_at").alias("last_action_at"),
        F.col("action").eqNullSafe(BUY).alias("owned"),
    )


def owned_titles(ledger: DataFrame) -> DataFrame:
    """Return the titles whose latest action is a buy. This is not a running balance: buy, buy, return is not owned."""
    return (
        ownership(ledger)
        .where("owned")
        .select("title", F.col("last_action_at").alias("bought_at"))
    )


def checkout_grid(books: DataFrame, owned: DataFrame) -> DataFrame:
    """Add a ``checked`` flag that is true for owned books, so that checking out an unedited grid is a no-op."""
    flagged = books.join(
        owned.select("title", F.lit(True).alias("checked")), "title", "left"
    )
    return flagged.select(*books.columns, F.isnotnull("checked").alias("checked"))


def checkout_actions(selection: DataFrame, owned: DataFrame) -> DataFrame:
    """Derive a checkout's actions: a buy for each checked, unowned title and a return for each unchecked, owned one."""
    desired_state = (
        selection.where(F.isnotnull("title"))
        .groupBy("title")
        .agg((F.count_if("checked") > 0).alias("wanted"))
    )
    joined = desired_state.join(
        owned.select("title", F.lit(True).alias("owned")), "title", "left"
    )
    changed = joined.where(F.col("wanted") != F.isnotnull("owned"))
    return changed.select(
        "title", F.when(F.col("wanted"), BUY).otherwise(RETURN).alias("action")
    )


def checkout_summary(actions: DataFrame) -> DataFrame:
    return actions.groupBy("action").agg(F.count("*").alias("title_count"))


def ownership_periods(ledger: DataFrame) -> DataFrame:
    """Return one row per run of consecutive buys of a title; ``buy_events`` above 1 means it was bought while owned."""
    events = latest_per_key(
        ledger.dropna(subset=["title", "action_at"]), ["title", "action_at"], ["action"]
    )
    return find_consecutive_runs(
        events, "title", "action_at", F.col("action") == BUY
    ).select(
        "title",
        F.col("first_at").alias("owned_from"),
        F.col("ender.action_at").alias("owned_until"),
        F.col("ender.action").alias("ended_by"),
        F.col("point_count").alias("buy_events"),
    )


def purchase_costs(ledger: DataFrame, observations: DataFrame) -> DataFrame:
    """Price each purchase at the title's latest positive price as of the purchase time, with no staleness limit."""
    prices = observations.where(F.col("current_price_vnd") > 0).select(
        "title",
        F.col("extracted_at").alias("action_at"),
        "current_price_vnd",
        "standard_price_vnd",
    )
    price = F.col("match.current_price_vnd")
    return as_of_join(
        ledger.where(F.col("action") == BUY), prices, "title", "action_at"
    ).select(
        "title",
        "action_at",
        F.col("match.action_at").alias("priced_at"),
        price.alias("price_vnd"),
        (F.greatest("match.standard_price_vnd", price) - price).alias("savings_vnd"),
    )
