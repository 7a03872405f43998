"""Stored analysis reports: recommendation formatting and parsing, the latest report, and recommendation uptake."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.text import strip
from shelfsight.functions.times import format_display_timestamp, seconds_between
from shelfsight.operators.joins import skew_join
from shelfsight.operators.timeline import as_of_join
from shelfsight.schemas import BUY
from shelfsight.sources.shared import materialize

# Recommendations have the format "BUY: title, title. REASON: text".
ACTION_MARKER, REASON_MARKER = "BUY:", "REASON:"


def format_recommendation(targets: Column, reasoning: Column) -> Column:
    return F.concat(
        F.lit(f"{ACTION_MARKER} "),
        F.array_join(targets, ", "),
        F.lit(f". {REASON_MARKER} "),
        reasoning,
    )


def parse_recommendations(insights: DataFrame) -> DataFrame:
    """Split each recommendation at its first reason marker. Without one, the whole text is the action."""
    text = F.col("business_recommendation")
    parts = F.split(text, REASON_MARKER, 2)
    action = strip(F.replace(F.get(parts, 0), F.lit(ACTION_MARKER)))
    return insights.select(
        "insight_id",
        "analyzed_at",
        format_display_timestamp("analyzed_at").alias("date_label"),
        F.when(text.contains(REASON_MARKER), action)
        .otherwise(text)
        .alias("action_text"),
        strip(F.get(parts, 1)).alias("reason_text"),
    )


def latest_insight(insights: DataFrame) -> DataFrame:
    """Return the latest report, or an empty DataFrame if there is none."""
    order_by = map(
        F.desc,
        ["analyzed_at", "insight_id", "business_recommendation", "trending_categories"],
    )
    return (
        insights.orderBy(*order_by)
        .limit(1)
        .select("analyzed_at", "trending_categories", "business_recommendation")
    )


def recommendation_uptake(
    reports: DataFrame,
    books: DataFrame,
    ledger: DataFrame,
    within: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return each recommended title with a catalog flag and its first purchase ``within`` the following period."""
    recommendations = materialize(
        reports.select(
            "reply_id",
            F.explode(F.array_distinct("targets")).alias("title"),
            F.col("analyzed_at").alias("action_at"),
        )
    )
    buys = ledger.where(F.col("action") == BUY).select("title", "action_at")
    next_buys = as_of_join(recommendations, buys, "title", "action_at", forward=True)
    buys_in_window = next_buys.where(
        seconds_between("action_at", "match.action_at") <= within.total_seconds()
    )
    catalog_titles = books.select("title", F.lit(True).alias("known"))
    return skew_join(
        skew_join(recommendations, buys_in_window, ["title", "action_at"], "left"),
        catalog_titles,
        "title",
        "left",
    ).select(
        "reply_id",
        "title",
        F.col("action_at").alias("recommended_at"),
        F.isnotnull("known").alias("in_catalog"),
        F.col("match.action_at").alias("bought_at"),
    )
