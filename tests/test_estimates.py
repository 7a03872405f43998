"""Check that sketch-based estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfsight.operators import estimates
from shelfsight.schemas import CATEGORIES, OBSERVATIONS
from tests.support import (
    book_id,
    day,
    run_sql_definition,
    read_rows,
    collect_rows,
    table,
    values,
)


def test_market_reach(answer, data_dir):
    rows_by_period = defaultdict(list, all=[])
    for row in read_rows(data_dir, "book_observations"):
        if row["extracted_at"]:
            rows_by_period["all"].append(row)
            rows_by_period[f"{row['extracted_at']:%Y-%m}"].append(row)
    result = answer("approx_market_reach", data_dir)
    assert sorted(values(result, "period")) == sorted(rows_by_period)
    for row in result:
        assert row["observation_count"] == len(rows_by_period[row["period"]])
        for column in ("title", "author", "publisher"):
            exact_count = len(
                set(values(rows_by_period[row["period"]], column)) - {None}
            )
            assert row[f"{column}_count"] == pytest.approx(exact_count, rel=0.03)


def test_price_quantiles(answer, data_dir):
    categories = dict(
        values(run_sql_definition(data_dir, "master_catalog"), "title", "category")
    )
    groups = defaultdict(list)
    for row in run_sql_definition(data_dir, "priced_readings"):
        if categories[row["title"]] is not None:
            groups[
                categories[row["title"]], row["extracted_at"].date().replace(day=1)
            ].append(row["current_price_vnd"])
    result = answer("approx_price_quantiles", data_dir)
    assert sorted(values(result, "category", "month_start")) == sorted(groups)
    for row in result:
        prices = groups[row["category"], row["month_start"]]
        assert row["reading_count"] == len(prices)
        for percentile in (10, 50, 90):
            estimate = row[f"p{percentile}_vnd"]
            assert estimate in prices
            assert 100 * sum(price < estimate for price in prices) <= (
                percentile + 1
            ) * len(prices)
            assert 100 * sum(price <= estimate for price in prices) >= (
                percentile - 1
            ) * len(prices)


def test_quantiles_preserve_prices_beyond_double_precision(spark):
    observation = {"title": "a", "extracted_at": day(0), "current_price_vnd": 2**53 + 1}
    labels = table(
        spark,
        CATEGORIES,
        {"book_id": book_id("a"), "udc_code": "8", "udc_name": "Literature"},
    )
    assert values(
        estimates.price_quantiles(table(spark, OBSERVATIONS, observation), labels),
        "p50_vnd",
    ) == [2**53 + 1]


def assert_frequency_bounds(result: list[dict], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {
        word for word, count in exact_counts.items() if count >= 0.005 * total
    } <= set(values(result, "keyword"))
    for row in result:
        assert exact_counts[row["keyword"]] >= 0.004 * total
        assert abs(row["mention_count"] - exact_counts[row["keyword"]]) <= 0.001 * total
        assert row["total_mentions"] == total


def test_frequent_keywords(answer, data_dir):
    keyword_lists = values(read_rows(data_dir, "book_observations"), "keywords")
    counts = Counter(
        word for words in keyword_lists for word in words or [] if word is not None
    )
    assert_frequency_bounds(answer("approx_frequent_keywords", data_dir), counts)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 300_000
    word = (
        F.when(F.col("id") % 200 < 3, F.col("id") % 200)
        .otherwise(F.col("id"))
        .cast("string")
    )
    name_columns = dict.fromkeys(("title", "author", "publisher"), word)
    columns = name_columns | {"keywords": F.array(word), "extracted_at": F.lit(day(0))}
    observations = spark.range(num_rows, numPartitions=7).withColumns(columns)
    counts = Counter(str(i % 200 if i % 200 < 3 else i) for i in range(num_rows))
    assert_frequency_bounds(
        collect_rows(estimates.frequent_keywords(observations)), counts
    )
    assert values(
        estimates.estimate_distinct_counts(observations), "title_count"
    ) == pytest.approx([len(counts)] * 2, rel=0.03)
