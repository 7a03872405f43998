"""Test physical plan properties that matter at cluster scale but do not show up in results on small data."""

import re

import pytest
from pyspark.sql import functions as F

from shelfsight.operators import catalog, pages, prices
from shelfsight.operators.joins import salted_join, skew_join
from shelfsight.plans.registry import QUERIES
from shelfsight.schemas import CATEGORIES, OBSERVATIONS, PRODUCT_PAGES
from tests.support import values


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, folders):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    return lambda name: get_final_plan(QUERIES[name](session, folders["tiny"]))


@pytest.mark.parametrize(
    "name",
    [
        "master_catalog",
        "catalog_changes",
        "keyword_trends",
        "price_changes",
        "discount_spells",
        "purchase_costs",
    ],
)
def test_observations_are_scanned_once_without_python_udfs_or_cross_joins(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("book_observations.parquet") == 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("name", ["validate_replies", "metric_discrepancies"])
def test_each_reply_json_column_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json") == 2


@pytest.mark.parametrize(
    "name",
    [
        "price_changes",
        "discount_spells",
        "ownership_periods",
        "purchase_costs",
        "crawl_attempts",
    ],
)
def test_history_queries_shuffle_on_composite_keys(plan_of, name):
    shuffle_keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan_of(name))
    assert shuffle_keys
    assert all("," in keys for keys in shuffle_keys)


@pytest.mark.parametrize("name", ["rising_books", "keyword_trends"])
def test_window_group_limit_applies_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    facts_df = session.range(200_000, numPartitions=8).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("payload")
    )
    counts_df = facts_df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(
        facts_df.join(counts_df, "key", how).agg(F.max(F.hash("*")))
    )
    assert "skew=true" in get_final_plan(
        skew_join(facts_df, counts_df, "key", how).agg(F.max(F.hash("*")))
    )


def test_salted_join_distributes_hot_key_by_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(30_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    joined_df = salted_join(
        skewed_df,
        session.range(100).selectExpr("id AS key", "1 AS known"),
        "key",
        "left",
        lane_rows=100,
    )
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.count("known").alias("known")
    )
    row_counts, match_counts = zip(*values(partition_stats_df, "rows", "known"))
    assert (sum(row_counts), sum(match_counts)) == (30_000, 15_050) and max(
        row_counts
    ) < 4_000


def test_labels_are_prefiltered_before_aggregation_only_for_small_batches(
    inputs, monkeypatch
):
    labels_df = inputs.read(CATEGORIES)
    batch_df = inputs.read(OBSERVATIONS)
    plan = get_final_plan(
        catalog.latest_labels(catalog.prefilter_labels(labels_df, batch_df))
    )
    assert plan.index("partial_max") < plan.index("LeftSemi")
    monkeypatch.setattr(catalog, "MAX_BROADCAST_IDS", 10)
    assert catalog.prefilter_labels(labels_df, batch_df) is labels_df


@pytest.mark.parametrize(
    "name", ["live_category_gaps", "rising_books", "approx_price_quantiles"]
)
def test_filters_do_not_compute_md5(plan_of, name):
    assert not re.search("Filter.*md5", plan_of(name))


def test_archive_is_filtered_before_html_is_shuffled(spark, inputs):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    archive_df = session.read.parquet(inputs.location(PRODUCT_PAGES).path)
    plan = get_final_plan(
        pages.latest_fetches(
            archive_df, archive_df.select("url").where("fetch_id % 9 = 0")
        )
    )
    plan_above_scan = plan[: re.search("FileScan.*html", plan).start()]
    assert (
        "BroadcastHashJoin"
        in plan_above_scan[plan_above_scan.rindex("Exchange hashpartitioning") :]
    )


def test_title_filter_is_pushed_down_to_scan(inputs):
    observations_df = inputs.read(OBSERVATIONS)
    assert "PushedFilters: [In(title" in get_final_plan(
        prices.price_history(
            observations_df, [observations_df.dropna().first().title, "Emma"]
        )
    )


def test_prices_are_aggregated_before_join(plan_of):
    plan_above_scan = plan_of("approx_price_quantiles").partition(
        "book_observations.parquet"
    )[0]
    assert plan_above_scan.rindex("Join") < plan_above_scan.rindex("partial_count")
