"""Market-wide queries on prices, demand and keyword trends."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsight.market import Market
from shelfsight.operators import estimates, prices, trends
from shelfsight.operators.gaps import exclude_titles
from shelfsight.schemas import CATEGORIES, OBSERVATIONS, SELECTION
from shelfsight.sources.folder import TableFolder

RISING_PERIOD = (datetime(2025, 4, 1, tzinfo=UTC), datetime(2025, 7, 1, tzinfo=UTC))


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(OBSERVATIONS)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(CATEGORIES)


def discount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books currently at least 20% off their list price, largest discount first."""
    return Market.of_folder(spark, data_dir).discount_alerts()


def unowned_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounted books that the library neither holds nor has purchased, compared with their price history."""
    market = Market.of_folder(spark, data_dir)
    deals = exclude_titles(market.discount_alerts(), market.in_library())
    return prices.compare_alerts_to_history(deals, market.read(OBSERVATIONS))


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations whose sale price looks like an extraction error and could trigger a false alert."""
    return prices.find_price_anomalies(_read_observations(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price observations of the selected titles, oldest first."""
    selected_titles = TableFolder(spark, data_dir).read(SELECTION).where("checked")
    return prices.price_history(_read_observations(spark, data_dir), selected_titles)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in a title's sale price between consecutive observations."""
    return prices.price_changes(_read_observations(spark, data_dir))


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price point per title and day, with the rolling 30-day minimum price."""
    return prices.daily_prices(_read_observations(spark, data_dir))


def discount_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each title stayed at least 20% off."""
    return prices.discount_spells(_read_observations(spark, data_dir))


def rising_books(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = RISING_PERIOD,
) -> DataFrame:
    """Return the top ten books per category by reviews gained during ``period``."""
    return trends.rising_books(
        _read_observations(spark, data_dir), _read_labels(spark, data_dir), *period
    )


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 keywords among each month's newly observed books, compared with the previous month."""
    return trends.keyword_trends(_read_observations(spark, data_dir))


def keyword_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of keywords that frequently co-occur on the current books."""
    return trends.cluster_keywords(Market.of_folder(spark, data_dir).books("keywords"))


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of titles, authors and publishers, per month and overall."""
    return estimates.estimate_distinct_counts(_read_observations(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles per category and month, over the full price history."""
    return estimates.price_quantiles(
        _read_observations(spark, data_dir), _read_labels(spark, data_dir)
    )


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keywords that account for at least 0.5% of all mentions in the log, with approximate counts."""
    return estimates.frequent_keywords(_read_observations(spark, data_dir))
