"""Example-based tests for the column functions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfsight.functions import links, numbers, page_fields, text, times
from tests.support import values

EXAMPLES = [
    (
        numbers.normalize_rating,
        {
            8.5: 4.3,
            85.0: 4.3,
            4.45: 4.5,
            5.0: 5.0,
            5.2: 2.6,
            10.0: 5.0,
            -4.45: -4.5,
            1e-9: 0.0,
        },
    ),
    (
        numbers.normalize_rating,
        {
            84.99999999999999: 4.2,
            2e300: 1e299,
            -1e20: -1e20,
            float("inf"): None,
            None: None,
        },
    ),
    (
        numbers.plain_decimal,
        {
            4.0: "4.0",
            4.35: "4.35",
            1e7: "10000000.0",
            1e-4: "0.0001",
            float("inf"): "inf",
        },
    ),
    (
        page_fields.rating,
        {
            "8,5 / 10": 8.5,
            "85/100": 85.0,
            "3/10/2021": None,
            "1/3/5": None,
            "4/50, 3  /5": None,
        },
    ),
    (
        page_fields.review_count,
        {"1.250 Reviews": 1250, "1.2k ratings": 1200, "5,5TR ĐÁNH GIÁ": 5_500_000},
    ),
    (
        page_fields.review_count,
        {"1.23456k reviews": 1234, "1.2.3m reviews, 0 reviews": 0, "3 k reviews": None},
    ),
    (
        page_fields.leading_amounts,
        {"150.000 đ 1,5₫ 7 VND": [150_000, 15], "5 đánh giá, 0vnd": [0], "1..2 đ": [2]},
    ),
    (
        page_fields.badge,
        {
            "(TOP 10)": True,
            "bán chạy": True,
            "Top 100": None,
            "Ban chay": None,
            "𠀀Top 10": None,
        },
    ),
    (
        text.words,
        {"Sử's 2nd_𠀀, ΟΔΟΣ.Α": ["sử", "s", "2nd", "𠀀", "οδος", "α"], "…": []},
    ),
    (
        text.fold_title,
        {
            " ĐẤT\N{NO-BREAK SPACE}\tRừng ": "dat rung",
            "e\N{COMBINING ACUTE ACCENT}": "e",
            None: None,
        },
    ),
    (
        times.publication_date,
        {"2021-03-09": date(2021, 3, 9), "9/3/2021": date(2021, 3, 9), "soon": None},
    ),
    (
        times.publication_date,
        {
            "03/2021": date(2021, 3, 1),
            "Tháng 8 2016": date(2016, 8, 1),
            "2021": date(2021, 1, 1),
        },
    ),
    (
        times.publication_date,
        {"2021-02-30": date(2021, 1, 1), "13/2021": date(2021, 1, 1), "123456": None},
    ),
    (
        lambda href: links.to_absolute_url(href, F.lit("d")),
        {"/a?b": "https://d/a?b", "//c/x": "https://c/x", "a": "a"},
    ),
]


@pytest.mark.parametrize(("function", "examples"), EXAMPLES)
def test_examples(spark, function, examples):
    df = spark.createDataFrame([(value,) for value in examples], ["given"])
    assert (
        dict(
            values(df.withColumn("result", function(F.col("given"))), "given", "result")
        )
        == examples
    )


def test_deal_threshold_is_applied_before_rounding(spark):
    prices = [
        (100_000, 80_000),
        (100_000, 80_001),
        (100_000, 79_950),
        (100_000, 0),
        (0, 5),
        (None, 5),
        (2**63 - 1, 1),
    ]
    list_price = F.col("listed")
    sale_price = F.col("paid")
    result = spark.createDataFrame(prices, "listed bigint, paid bigint").select(
        numbers.is_deal(list_price, sale_price).alias("deal"),
        numbers.discount_percentage(list_price, sale_price).alias("percent"),
    )
    expected = [
        (True, 20.0),
        (False, 20.0),
        (True, 20.1),
        (False, 100.0),
        (False, None),
        (False, None),
        (True, 100.0),
    ]
    assert values(result, "deal", "percent") == expected


def test_fill_template_does_not_expand_placeholders_in_values(spark):
    df = spark.createDataFrame([("{b} 100%s", None)], "a string, b int")
    assert values(
        df.select(text.fill_template("{{{a}}}{b}!").alias("text")), "text"
    ) == ["{{b} 100%s}!"]
