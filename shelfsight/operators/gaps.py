"""Collection gap analysis: market titles missing from the library, by category and by book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.text import surrogate_key
from shelfsight.functions.times import publication_date
from shelfsight.operators.ranking import top_n
from shelfsight.schemas import DEMAND_METRICS

BOOK_GAP_COLUMNS = (
    "title",
    "author_name",
    "category",
    "publish_date",
    "current_price_vnd",
    *DEMAND_METRICS,
)


def exclude_titles(books: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the books whose exact title is not in ``titles``."""
    return books.join(titles.select("title").distinct(), "title", "left_anti")


def with_title_flag(catalog: DataFrame, titles: DataFrame, flag_col: str) -> DataFrame:
    """Flag the books in ``titles``. The join key is ``book_id`` because the catalog is already partitioned by it."""
    book_ids = titles.where(F.isnotnull("title")).select(
        surrogate_key("title").alias("book_id")
    )
    flags = book_ids.distinct().withColumn(flag_col, F.lit(True))
    return catalog.join(flags, "book_id", "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def category_gaps(catalog: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compare market supply with inventory per category, largest gap first.

    A title listed in ``holdings`` counts as held even if it has no copies.
    """
    return (
        with_title_flag(catalog.where(F.isnotnull("category")), holdings, "held")
        .groupBy("category")
        .agg(
            F.count("*").alias("total_market_supply"),
            F.count_if("held").alias("library_owned_count"),
            F.count_if(~F.col("held")).alias("collection_gap_volume"),
        )
        .orderBy(F.desc("collection_gap_volume"), "category")
    )


def live_category_gaps(
    catalog: DataFrame, holdings: DataFrame, owned: DataFrame
) -> DataFrame:
    """Compute category gaps including checkout purchases. Returning a purchase never cancels an inventory entry."""
    is_held = F.col("held")
    is_bought = F.col("bought")
    return (
        with_title_flag(
            with_title_flag(catalog.where(F.isnotnull("category")), holdings, "held"),
            owned,
            "bought",
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("total_market_supply"),
            F.count_if(is_held).alias("held_count"),
            F.count_if(is_bought & ~is_held).alias("bought_count"),
            F.count_if(~is_bought & ~is_held).alias("open_gap"),
        )
    )


def top_category_gaps(gaps: DataFrame, limit: int = 10) -> DataFrame:
    nonzero_gaps = gaps.where(F.col("collection_gap_volume") > 0).select(
        "category", "collection_gap_volume"
    )
    return top_n(nonzero_gaps, [F.desc("collection_gap_volume"), "category"], limit)


def book_gaps(
    catalog: DataFrame, holdings: DataFrame, limit: int = 100, parse_dates: bool = False
) -> DataFrame:
    """Rank books missing from the inventory: bestsellers first, then by review count, then by publication date.

    Unless ``parse_dates`` is set, dates are compared as strings, which ranks the placeholder as the most recent.
    """
    publish_date = (
        publication_date("publish_date") if parse_dates else F.col("publish_date")
    )
    order_by = [
        F.desc("is_bestseller"),
        F.desc("review_count"),
        publish_date.desc(),
        "title",
    ]
    return top_n(
        exclude_titles(catalog, holdings).select(*BOOK_GAP_COLUMNS), order_by, limit
    )


def open_gaps(ranked_gaps: DataFrame, owned: DataFrame, limit: int = 50) -> DataFrame:
    """Remove purchased books from ``ranked_gaps`` and re-rank the rest, without backfilling from outside that list."""
    remaining_gaps = ranked_gaps.join(owned, "title", "left_anti").withColumnRenamed(
        "rank", "gap_rank"
    )
    return top_n(remaining_gaps, ["gap_rank"], limit).drop(
        "gap_rank", "current_price_vnd"
    )
