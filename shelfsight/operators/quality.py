"""Data quality checks for the completeness and plausibility of extracted observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.numbers import normalize_rating
from shelfsight.functions.times import utc_day
from shelfsight.schemas import BOOK_FIELDS, OBSERVATIONS, SCHEMAS, STRING, STRING_ARRAY


def _is_missing(name: str) -> Column:
    data_type = SCHEMAS[OBSERVATIONS][name].dataType
    if data_type == STRING:
        return F.isnull(name) | (F.col(name) == "")
    if data_type == STRING_ARRAY:
        return F.isnull(name) | (F.size(name) == 0)
    return F.isnull(name)


def field_completeness(observations: DataFrame) -> DataFrame:
    """Count null or empty values per field and UTC day. A spike usually means that a site changed its layout."""
    daily_counts = observations.groupBy(
        utc_day("extracted_at").alias("observed_day")
    ).agg(
        F.count("*").alias("row_count"),
        *[F.count_if(_is_missing(name)).alias(name) for name in BOOK_FIELDS]
    )
    field_counts = daily_counts.unpivot(
        ["observed_day", "row_count"], list(BOOK_FIELDS), "field_name", "missing_count"
    )
    missing_share = (F.col("missing_count") / F.col("row_count")).alias("missing_share")
    return field_counts.select(
        "observed_day", "field_name", "row_count", "missing_count", missing_share
    )


def normalized_ratings(observations: DataFrame) -> DataFrame:
    """Return each observation's raw rating and its value normalized to a five-point scale."""
    raw_rating = F.col("rating_score")
    return observations.select(
        "title",
        "extracted_at",
        raw_rating.alias("raw_rating"),
        normalize_rating(raw_rating).alias("rating_score"),
    )
