"""The master catalog: every current book joined to its subject label. All reports are built on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.text import surrogate_key
from shelfsight.operators.ranking import latest_per_key

# Maps each catalog column, in output order, to its source book column, or to None if it comes from the label.
_SOURCE_COLUMNS = {
    "book_id": "title",
    "title": "title",
    "author_name": "author",
    "publisher_name": "publisher",
    "udc_code": None,
    "category": None,
    "categorized_at": None,
    "publish_date": "publish_date",
    "standard_price_vnd": "standard_price_vnd",
    "current_price_vnd": "current_price_vnd",
    "rating_score": "rating_score",
    "review_count": "review_count",
    "is_bestseller": "is_bestseller",
    "all_keywords": "keywords",
}
CATALOG_COLUMNS = tuple(_SOURCE_COLUMNS)
# Ids are 32 characters long, so this limits the broadcast to about 10 MB.
MAX_BROADCAST_IDS = 200_000


def required_book_columns(columns: Sequence[str]) -> list[str]:
    """Return the book columns needed to build the given catalog columns. Unmapped names pass through unchanged."""
    return list(
        dict.fromkeys(
            filter(
                None, ["title", *[_SOURCE_COLUMNS.get(name, name) for name in columns]]
            )
        )
    )


def prefilter_labels(labels: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter labels to the batch's titles with a broadcast semi join, to avoid shuffling the rest.

    If the batch is too large to broadcast, return all labels.
    """
    book_ids = batch.where(F.isnotnull("title")).select(
        surrogate_key("title").alias("book_id")
    )
    return (
        labels.join(F.broadcast(book_ids), "book_id", "left_semi")
        if book_ids.count() <= MAX_BROADCAST_IDS
        else labels
    )


def latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label for each book, so that relabelled books do not produce duplicate rows in joins."""
    valid_labels = labels.where(F.isnotnull("book_id"))
    latest = latest_per_key(
        valid_labels, ["book_id"], ["categorized_at", "udc_code", "udc_name"]
    )
    return latest.withColumnRenamed("udc_name", "category")


def master_catalog(
    books: DataFrame, labels: DataFrame, columns: Sequence[str] = CATALOG_COLUMNS
) -> DataFrame:
    """Build the catalog with one row per book, including unclassified books.

    This is equivalent to joining the full star schema, but needs only one join because names and keywords are already
    on the book record.
    """
    keywords = F.sort_array(F.array_compact("keywords"))
    derived_columns = {
        "author_name": F.col("author"),
        "publisher_name": F.col("publisher"),
        "rating_score": F.coalesce("rating_score", F.lit(0.0)),
        "review_count": F.coalesce("review_count", F.lit(0)),
        "is_bestseller": F.coalesce("is_bestseller", F.lit(False)),
        "all_keywords": F.when(F.size(keywords) > 0, F.array_join(keywords, ", ")),
    }
    labelled = books.withColumn("book_id", surrogate_key("title")).join(
        latest_labels(labels), "book_id", "left"
    )
    return labelled.select(
        *[derived_columns.get(name, F.col(name)).alias(name) for name in columns]
    )
