"""Market trends: review growth, monthly keyword counts and keyword clusters."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.functions.text import surrogate_key
from shelfsight.functions.times import instant, utc_month
from shelfsight.operators.books import latest_observations
from shelfsight.operators.catalog import latest_labels
from shelfsight.operators.graph import connected_components
from shelfsight.operators.ranking import top_n_per_group
from shelfsight.operators.similarity import find_cooccurring_items


def rising_books(
    observations: DataFrame,
    labels: DataFrame,
    start: datetime,
    end: datetime,
    limit: int = 10,
) -> DataFrame:
    """Return the top books per category by reviews gained in ``[start, end)``. A review count of 0 means unknown."""
    time = F.col("extracted_at")
    reviews = F.col("review_count")
    gains = (
        observations.where(
            F.isnotnull("title")
            & (reviews > 0)
            & (time >= instant(start))
            & (time < instant(end))
        )
        .groupBy("title")
        .agg(
            F.min_by(reviews, F.struct(time, -reviews)).alias("first_reviews"),
            F.max_by(reviews, F.struct(time, reviews)).alias("last_reviews"),
        )
        .withColumns(
            {
                "review_gain": F.col("last_reviews") - F.col("first_reviews"),
                "book_id": surrogate_key("title"),
            }
        )
        .where(F.col("review_gain") > 0)
        .join(latest_labels(labels).where(F.isnotnull("category")), "book_id")
    )
    top_books = top_n_per_group(
        gains, "category", [F.desc("review_gain"), "title"], limit
    )
    return top_books.select(
        "category", "rank", "title", "first_reviews", "last_reviews", "review_gain"
    )


def keyword_trends(observations: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top keywords among the books first seen in each month, with the previous month's count."""
    books = latest_observations(
        observations, ["keywords"], month_start=utc_month(F.min("extracted_at"))
    )
    mentions = books.select(
        "month_start", F.explode(F.array_distinct("keywords")).alias("keyword")
    ).dropna()
    counts = mentions.groupBy("month_start", "keyword").agg(
        F.count("*").alias("book_count")
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    previous_month = (
        Window.partitionBy("keyword").orderBy(month_index).rangeBetween(-1, -1)
    )
    with_previous = counts.withColumn(
        "previous_count", F.coalesce(F.sum("book_count").over(previous_month), F.lit(0))
    )
    top_keywords = top_n_per_group(
        with_previous, "month_start", [F.desc("book_count"), "keyword"], limit
    )
    return top_keywords.select(
        "month_start", "rank", "keyword", "book_count", "previous_count"
    )


def cluster_keywords(
    books: DataFrame, min_books: int = 2, inv_jaccard: int = 5
) -> DataFrame:
    """Cluster keywords into connected components by co-occurrence, each named after its alphabetically first keyword.

    Two keywords are linked if at least ``min_books`` books have both and their Jaccard similarity is at least
    ``1 / inv_jaccard``.
    """
    edges, counts = find_cooccurring_items(
        books.select(F.col("keywords").alias("items")), min_books, inv_jaccard
    )
    themes = connected_components(edges).toDF("keyword", "theme", "theme_size")
    return counts.toDF("keyword", "book_count").join(themes, "keyword")
