"""Queries on library holdings, collection gaps and purchase recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsight.jobs.analysis import analyze
from shelfsight.jobs.checkout import commit_checkout
from shelfsight.market import Market
from shelfsight.operators import editions, gaps, ledger, strategy
from shelfsight.plans.trial import RUN_AT, create_sandbox
from shelfsight.schemas import HOLDINGS, LEDGER, OBSERVATIONS, RULE_TERMS, SELECTION
from shelfsight.sources.folder import TableFolder


def category_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare market and inventory book counts per category."""
    return Market.of_folder(spark, data_dir).category_gaps()


def top_category_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 categories with the largest collection gaps."""
    return Market.of_folder(spark, data_dir).top_category_gaps()


def live_category_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category gaps, counting checkout purchases as well as the inventory."""
    market = Market.of_folder(spark, data_dir)
    return gaps.live_category_gaps(
        market.catalog("book_id", "category"), market.read(HOLDINGS), market.owned()
    )


def book_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 books by demand that are missing from the inventory."""
    return Market.of_folder(spark, data_dir).book_gaps()


def book_gaps_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book gaps, breaking ties by the parsed publication date instead of the raw string."""
    return Market.of_folder(spark, data_dir).book_gaps(parse_dates=True)


def work_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 works by demand with no title variant or edition held or owned."""
    market = Market.of_folder(spark, data_dir)
    groups = editions.edition_groups(market.books(*editions.EDITION_COLUMNS))
    return editions.work_gaps(
        market.catalog("book_id", *editions.WORK_GAP_COLUMNS),
        groups,
        market.in_library(),
    )


def open_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase candidates: the top 50 book gaps that have not yet been purchased."""
    return Market.of_folder(spark, data_dir).open_gaps()


def holdings_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled inventory titles to market titles to detect false gaps."""
    market = Market.of_folder(spark, data_dir)
    return editions.fuzzy_match_holdings(market.read(HOLDINGS), market.books("title"))


def acquisition_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three purchase candidates, with the reason for each."""
    market = Market.of_folder(spark, data_dir)
    return strategy.acquisition_targets(market.top_category_gaps(), market.open_gaps())


def micro_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to two (category, title word) pairs shared by multiple purchase candidates."""
    market = Market.of_folder(spark, data_dir)
    return strategy.micro_trends(market.open_gaps(), market.read(RULE_TERMS))


def gap_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the category gaps and purchase candidates as two text briefs for a strategist or a model."""
    market = Market.of_folder(spark, data_dir)
    return strategy.gap_briefs(market.top_category_gaps(), market.open_gaps())


def analyze_trends(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the rule-based analysis job and return the stored buying report."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return analyze(warehouse, inputs.read(RULE_TERMS), run_at)


def owned_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles whose latest ledger action is a buy."""
    return Market.of_folder(spark, data_dir).owned()


def checkout_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the buys and returns that the current selection would record. Nothing is written."""
    market = Market.of_folder(spark, data_dir)
    return ledger.checkout_actions(market.read(SELECTION), market.owned())


def checkout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buys and returns that the current selection would record. Nothing is written."""
    return ledger.checkout_summary(checkout_preview(spark, data_dir))


def checkout_commit(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the checkout job and return the buys and returns that it appended to the ledger."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return commit_checkout(warehouse, inputs.read(SELECTION), run_at)


def ownership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership periods of each title, showing any duplicate buys."""
    return ledger.ownership_periods(TableFolder(spark, data_dir).read(LEDGER))


def purchase_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the last market price observed before it."""
    inputs = TableFolder(spark, data_dir)
    return ledger.purchase_costs(inputs.read(LEDGER), inputs.read(OBSERVATIONS))
