"""Tests for batch job outputs, idempotency and crash recovery."""

import uuid
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfsight.jobs import checkout, frontier, replies, setup, star_schema
from shelfsight.jobs.current_books import merge_books
from shelfsight.jobs.harvest import UNUSABLE_SITES_SCHEMA, UNUSABLE_SITES, harvest
from shelfsight.jobs.views import VIEWS
from shelfsight.market import Market
from shelfsight.operators import gaps, star
from shelfsight.operators.prices import find_price_anomalies
from shelfsight.operators.sites import validate_sites
from shelfsight.plans.registry import QUERIES
from shelfsight.plans.trial import RUN_AT
from shelfsight.schemas import (
    FRONTIER,
    HOLDINGS,
    INSIGHTS,
    LISTING_PAGES,
    MODEL_REPLIES,
    OBSERVATION_COLUMNS,
    OBSERVATIONS,
    SELECTION,
    SITES,
    WAREHOUSE_TABLES,
)
from shelfsight.sources.folder import TableFolder
from shelfsight.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    run_sql_definition,
    crash_after_each_write,
    table,
    values,
)


def test_sql_views_match_queries_and_reflect_appends(spark, folders, tmp_path):
    source = TableFolder(spark, folders["awkward"])
    warehouse = Warehouse(spark, tmp_path, database="awkward")
    for _ in range(2):
        setup.load_tables(warehouse, source)
        setup.register_tables_and_views(warehouse)
    for name in WAREHOUSE_TABLES:
        assert_same_rows(spark.table(f"awkward.{name}"), source.read(name))
    for name in VIEWS:
        view = spark.table(f"awkward.{name}")
        query = QUERIES[name](spark, folders["awkward"]).drop("book_count")
        assert view.dtypes == query.dtypes
        assert_same_rows(view, query)

    discounted_book = {
        "title": "Late",
        "standard_price_vnd": 10,
        "current_price_vnd": 5,
    }
    Warehouse(spark, tmp_path).log(OBSERVATIONS).append(
        table(spark, OBSERVATIONS, discounted_book)
    )
    assert "Late" in values(
        spark.sql("SELECT title FROM awkward.discount_alerts"), "title"
    )


def test_harvest_reports_unusable_sites_and_writes_nothing_without_links(
    spark, folders, blank_warehouse, caplog
):
    invalid_sites = [{"site_name": f"broken {i}"} for i in range(150)]
    sites = (
        TableFolder(spark, folders["awkward"])
        .read(SITES)
        .union(table(spark, SITES, *invalid_sites))
    )
    for _ in range(2):
        assert harvest(
            blank_warehouse, sites, table(spark, LISTING_PAGES), RUN_AT
        ).isEmpty()
    assert blank_warehouse.log(FRONTIER).batches() == []
    unusable = [
        "no domain",
        "no list",
        "no rule",
        "cut off",
        "missing",
        *values(invalid_sites, "site_name"),
    ]
    assert sorted(
        values(
            blank_warehouse.log(UNUSABLE_SITES, UNUSABLE_SITES_SCHEMA).read(),
            "site_name",
        )
    ) == sorted(unusable)
    assert {record.args[0] for record in caplog.records} == {len(unusable)}


def test_selectors_must_be_json_object_and_last_duplicate_key_wins(spark):
    selectors = [
        '{"book_link": "a.old", "book_link": "a.new"}',
        '"a.card"',
        '[{"book_link": "a.card"}]',
        "null",
    ]
    configs = [
        {"config_json": f'{{"domain": "d", "seed_urls": [], "selectors": {text}}}'}
        for text in selectors
    ]
    result = values(
        validate_sites(table(spark, SITES, *configs)), "link_rule", "problem"
    )
    assert result == [("a.new", None)] + [(None, "it has no rule for book links")] * 3


def test_replies_are_ingested_exactly_once_across_crashes_and_new_input(
    spark, folders, warehouse, inputs, monkeypatch
):
    all_replies = inputs.read(MODEL_REPLIES)
    for available_replies in (
        all_replies.where(F.col("replied_at") < day(90)),
        all_replies,
    ):
        crash_after_each_write(
            monkeypatch,
            lambda: replies.ingest_extractions(warehouse, available_replies, RUN_AT),
        )
        crash_after_each_write(
            monkeypatch, lambda: replies.ingest_insights(warehouse, available_replies)
        )

    outcomes = QUERIES["ingest_extraction_replies"](spark, folders["tiny"])
    reports = QUERIES["ingest_insight_replies"](spark, folders["tiny"])
    assert_same_rows(
        warehouse.log(OBSERVATIONS).read(),
        outcomes.where("reason IS NULL").select(*OBSERVATION_COLUMNS),
    )
    assert_same_rows(
        warehouse.log(FRONTIER).read().select("url", "status"),
        outcomes.select("url", "status").dropna(),
    )
    assert_same_rows(
        warehouse.log(INSIGHTS).read(),
        reports.where("accepted").drop("reply_id", "accepted"),
    )
    rejected_ids = values(outcomes.dropna(subset="reason"), "reply_id") + values(
        reports.where("NOT accepted"), "reply_id"
    )
    quarantined = warehouse.log(
        replies.QUARANTINE_TABLE, replies.QUARANTINE_SCHEMA
    ).read()
    assert_same_rows(
        quarantined.drop("reason"),
        all_replies.where(F.col("reply_id").isin(rejected_ids)),
    )


def test_purchase_closes_gap_and_return_reopens_it(spark, warehouse):
    def get_open_gap_titles():
        return values(Market(warehouse).open_gaps(), "title")

    title = get_open_gap_titles()[0]
    checkout.commit_checkout(
        warehouse, table(spark, SELECTION, {"title": title, "checked": True}), RUN_AT
    )
    assert title not in get_open_gap_titles()
    checkout.commit_checkout(
        warehouse, table(spark, SELECTION, {"title": title}), RUN_AT + timedelta(days=1)
    )
    assert get_open_gap_titles()[0] == title


def test_gap_dates_sort_as_strings_unless_parsed(spark, blank_warehouse):
    dates = {"new": "12/2024", "old": "2001-01-01", "undated": None}
    books = [{"title": title, "publish_date": date} for title, date in dates.items()]
    blank_warehouse.log(OBSERVATIONS).append(table(spark, OBSERVATIONS, *books))
    catalog = Market(blank_warehouse).catalog()
    holdings = table(spark, HOLDINGS)
    assert values(gaps.book_gaps(catalog, holdings), "title") == [
        "undated",
        "old",
        "new",
    ]
    assert values(gaps.book_gaps(catalog, holdings, parse_dates=True), "title") == [
        "new",
        "old",
        "undated",
    ]


def test_out_of_order_book_merges_match_full_recompute(spark, folders, blank_warehouse):
    observations = TableFolder(spark, folders["awkward"]).read(OBSERVATIONS)
    expected = run_sql_definition(folders["awkward"], "clean_books")
    for bucket in range(3):
        merged = merge_books(
            blank_warehouse, observations.where(F.pmod(F.hash("*"), F.lit(3)) == bucket)
        )
    assert_same_rows(merged.drop("change_kind"), expected)
    with pytest.raises(Exception, match="stopped"):
        merge_books(
            blank_warehouse,
            observations.withColumn(
                "author", F.coalesce("author", F.raise_error("stopped"))
            ),
        )
    unchanged = [row | {"change_kind": "unchanged"} for row in expected]
    assert_same_rows(merge_books(blank_warehouse, observations), unchanged)


def test_frontier_state_is_partitioned_by_status(spark, folders, tmp_path):
    warehouse = Warehouse(spark, tmp_path, TableFolder(spark, folders["awkward"]))
    frontier.compact_frontier(warehouse)
    partitions = {
        path.name.partition("=")[2] for path in Path(tmp_path).rglob("status_group=*")
    }
    assert partitions == {"UNVISITED", "IN_PROGRESS", "VISITED", "FAILED", "OTHER"}
    assert warehouse.log(FRONTIER).batches() == []


def test_joined_star_schema_matches_catalog(spark, warehouse):
    star_schema.publish_star_schema(warehouse)
    warehouse.log(OBSERVATIONS).append(
        table(spark, OBSERVATIONS, {"title": "New", "keywords": ["b", "a", "a"]})
    )
    tables = star_schema.publish_star_schema(warehouse)
    keywords = (
        tables["bridge_book_keywords"]
        .join(tables["dim_keywords"], "keyword_id")
        .groupBy("book_id")
    )
    keywords = keywords.agg(
        F.array_join(F.sort_array(F.collect_list("keyword_name")), ", ").alias(
            "all_keywords"
        )
    )
    joined = tables["fact_inventory"].join(tables["dim_authors"], "author_id")
    joined = joined.join(tables["dim_publishers"], "publisher_id")
    columns = ("book_id", "title", "author_name", "publisher_name", "all_keywords")
    assert_same_rows(
        joined.join(keywords, "book_id", "left").select(*columns),
        Market(warehouse).catalog(*columns),
    )


@pytest.mark.parametrize(
    "damage", [lambda authors: authors.union(authors), lambda authors: authors.limit(1)]
)
def test_star_schema_with_key_violations_is_not_published(
    warehouse, monkeypatch, damage
):
    original_dim_authors = star.dim_authors
    monkeypatch.setattr(
        star, "dim_authors", lambda books: damage(original_dim_authors(books))
    )
    with pytest.raises(ValueError, match="author_id"):
        star_schema.publish_star_schema(warehouse)
    with pytest.raises(FileNotFoundError):
        warehouse.releases(star_schema.STAR_SCHEMA).current()


def test_valid_price_is_not_flagged_with_only_two_observations(spark):
    prices_by_title = {
        "two": [179_000, 17_900_000],
        "three": [179_000, 180_000, 17_900_000],
    }
    rows = [
        {"title": title, "current_price_vnd": price}
        for title, prices in prices_by_title.items()
        for price in prices
    ]
    assert values(
        find_price_anomalies(table(spark, OBSERVATIONS, *rows)), "title", "issue"
    ) == [("three", "far_above_usual")]
