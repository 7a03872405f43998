"""Queries on the current books, their star schema and their subject labels."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.functions.times import instant
from shelfsight.jobs import star_schema
from shelfsight.jobs.categorization import categorize
from shelfsight.jobs.current_books import merge_books
from shelfsight.market import Market
from shelfsight.operators import books, editions, quality, star, subjects
from shelfsight.plans.trial import RUN_AT, create_sandbox
from shelfsight.schemas import CATEGORIES, OBSERVATIONS, RULE_TERMS
from shelfsight.sources.folder import TableFolder

CHANGES_SINCE = datetime(2025, 4, 1, tzinfo=UTC)
INITIAL_LOAD_PERIOD = (
    datetime(2025, 2, 1, tzinfo=UTC),
    datetime(2025, 6, 1, tzinfo=UTC),
)


def clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each title, with placeholders for missing values."""
    return Market.of_folder(spark, data_dir).books()


def master_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current book with its names, subject class, prices, demand metrics and keywords."""
    return Market.of_folder(spark, data_dir).catalog()


def books_upsert(
    spark: SparkSession,
    data_dir: str,
    first_load: tuple[datetime, datetime] = INITIAL_LOAD_PERIOD,
) -> DataFrame:
    """Load the current books table from the ``first_load`` period, upsert all other observations, and return it."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    start, end = map(instant, first_load)
    in_period = (
        (F.col("extracted_at") >= start) & (F.col("extracted_at") < end)
    ).eqNullSafe(True)
    merge_books(warehouse, inputs.read(OBSERVATIONS).where(in_period))
    return merge_books(warehouse, inputs.read(OBSERVATIONS).where(~in_period))


def catalog_changes(
    spark: SparkSession, data_dir: str, since: datetime = CHANGES_SINCE
) -> DataFrame:
    """Return the books added or updated since the given date, with the fields that changed."""
    return books.catalog_changes(TableFolder(spark, data_dir).read(OBSERVATIONS), since)


def dim_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author dimension from the current books."""
    return star.dim_authors(Market.of_folder(spark, data_dir).books("author"))


def dim_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the publisher dimension from the current books."""
    return star.dim_publishers(Market.of_folder(spark, data_dir).books("publisher"))


def dim_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyword dimension from the current books."""
    return star.dim_keywords(
        Market.of_folder(spark, data_dir).books("title", "keywords")
    )


def bridge_book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table that maps current book ids to keyword ids."""
    return star.bridge_book_keywords(
        Market.of_folder(spark, data_dir).books("title", "keywords")
    )


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of current books, with surrogate keys in place of names."""
    return star.fact_inventory(clean_books(spark, data_dir))


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the star schema, then summarise the stored tables by publisher."""
    _, warehouse = create_sandbox(spark, data_dir)
    return star.publisher_summary(star_schema.publish_star_schema(warehouse))


def udc_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine top-level subject classes with their catalog book counts."""
    return subjects.count_books_per_class(
        Market.of_folder(spark, data_dir).catalog("udc_code")
    )


def uncategorized_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification backlog: current books that have an overview but no label."""
    return Market.of_folder(spark, data_dir).backlog()


def categorize_books(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the rule-based classification job over the backlog and return the new labels."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return categorize(warehouse, inputs.read(RULE_TERMS), run_at)


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book ids with label issues: orphaned labels, conflicts, unknown codes or mismatched class names."""
    market = Market.of_folder(spark, data_dir)
    return subjects.find_label_issues(market.read(CATEGORIES), market.books("title"))


def edition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title to its group of spelling variants and editions."""
    return editions.edition_groups(
        Market.of_folder(spark, data_dir).books(*editions.EDITION_COLUMNS)
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each observation field is missing per day."""
    return quality.field_completeness(TableFolder(spark, data_dir).read(OBSERVATIONS))


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each observation's rating to a five-point scale."""
    return quality.normalized_ratings(TableFolder(spark, data_dir).read(OBSERVATIONS))
