"""Check that the daily run matches a stage-by-stage reference implementation, even after a crash at any write."""

import pytest
from shelfsight.jobs.daily import run_daily
from shelfsight.market import Market, MaterializedMarket
from shelfsight.operators import books, catalog
from shelfsight.plans.trial import RUN_AT, create_sandbox
from shelfsight.schemas import (
    CATEGORIES,
    FRONTIER,
    INSIGHTS,
    OBSERVATIONS,
    SCHEMAS,
    WAREHOUSE_TABLES,
)
from shelfsight.sources.folder import TableFolder
from tests.brute_force import pages
from tests.support import (
    assert_same_rows,
    day,
    run_sql_definition,
    read_rows,
    crash_after_each_write,
    values,
    write_tables,
)


@pytest.fixture
def afterwards(data_dir, tmp_path) -> str:
    """Return a directory with the expected tables after one run, excluding the report's ID and text."""
    tables = {name: read_rows(data_dir, name) for name in SCHEMAS}
    tables[FRONTIER] += pages.read_listings(data_dir)["harvest_links"]
    queue = run_sql_definition(
        write_tables(tmp_path / "harvested", **tables), "pending_urls"
    )
    timestamps = dict.fromkeys(
        ["discovered_at", "last_visited_at", "extracted_at"], RUN_AT
    )
    for entry, result in zip(queue, pages.extract(queue, pages.read_pages(data_dir))):
        claim = (
            entry
            | timestamps
            | {"status": "IN_PROGRESS", "retry_count": entry["retry_count"] or 0}
        )
        tables[FRONTIER] += [claim, claim | result]
        tables[OBSERVATIONS] += [] if result["reason"] else [result | timestamps]
    tables[CATEGORIES] += run_sql_definition(
        write_tables(tmp_path / "extracted", **tables), "categorize_books"
    )
    labelled_dir = write_tables(tmp_path / "labelled", **tables)
    if run_sql_definition(labelled_dir, "open_gaps") and run_sql_definition(
        labelled_dir, "top_category_gaps"
    ):
        tables[INSIGHTS].append({"analyzed_at": RUN_AT})
    return write_tables(tmp_path / "analysed", **tables)


def test_catalog_matches_reference_after_run(answer, data_dir, afterwards):
    assert_same_rows(
        answer("daily_run", data_dir), run_sql_definition(afterwards, "master_catalog")
    )


def test_restart_query_reports_added_row_counts(answer, data_dir, afterwards):
    row_counts = {
        name: (len(read_rows(data_dir, name)), len(read_rows(afterwards, name)))
        for name in WAREHOUSE_TABLES
    }
    expected = [
        {"table_name": name, "rows_before": old, "rows_added": new - old}
        for name, (old, new) in row_counts.items()
    ]
    assert_same_rows(answer("daily_run_restart", data_dir), expected)


@pytest.mark.parametrize("data_dir", ["awkward"], indirect=True)
def test_crash_after_each_write_does_not_lose_or_duplicate_rows(
    spark, data_dir, afterwards, monkeypatch
):
    inputs, warehouse = create_sandbox(spark, data_dir)

    def run_attempt():
        visited = warehouse.log(FRONTIER).read().where("status = 'VISITED'")
        assert visited.count() <= warehouse.log(OBSERVATIONS).read().count()
        run_daily(warehouse, inputs, RUN_AT)

    assert crash_after_each_write(monkeypatch, run_attempt) >= 6
    run_attempt()
    for name in (FRONTIER, OBSERVATIONS, CATEGORIES):
        assert_same_rows(warehouse.read(name), read_rows(afterwards, name))
    assert warehouse.log(INSIGHTS).read().count() == 1


def test_incremental_runs_harvest_only_new_fetches_and_clean_books_once(
    spark, blank_warehouse, tmp_path, monkeypatch
):
    original_clean_books = books.clean_books
    calls = []
    monkeypatch.setattr(
        books,
        "clean_books",
        lambda *args: calls.append(1) or original_clean_books(*args),
    )
    config = '{"domain": "shop.example", "seed_urls": ["shelf"], "selectors": {"book_link": "a.card"}}'
    tables = {
        "shop_sites": [{"site_name": "shop", "config_json": config}],
        "listing_pages": [],
        "product_pages": [],
    }
    queued_counts = []
    for day_index, price in enumerate([100, None, 80]):
        if price:
            fetch = {"fetch_id": day_index, "fetched_at": day(day_index)}
            tables["listing_pages"].append(
                fetch | {"url": "shelf", "html": "<a class=card href=dune>"}
            )
            tables["product_pages"].append(
                fetch | {"url": "dune", "html": f"<h1>Dune</h1>{price} VND"}
            )
        inputs = TableFolder(spark, write_tables(tmp_path / str(day_index), **tables))
        assert values(
            run_daily(blank_warehouse, inputs, day(day_index + 0.5)).catalog(), "title"
        ) == ["Dune"]
        queued_counts.append(
            values(blank_warehouse.read(FRONTIER), "status").count("UNVISITED")
        )
    assert (queued_counts, len(calls)) == ([1, 1, 2], 3)
    assert values(
        blank_warehouse.read(OBSERVATIONS).orderBy("extracted_at"), "current_price_vnd"
    ) == [100, 80]


def test_materialized_catalog_matches_lazy_on_nulls_duplicates_and_empty_tables(
    spark, data_dir
):
    tables = TableFolder(spark, data_dir)
    materialized = MaterializedMarket(tables)
    lazy = Market(tables)
    for columns in [(), ("category", "title"), ("book_id", "page_count")]:
        assert_same_rows(materialized.catalog(*columns), lazy.catalog(*columns))
    assert_same_rows(materialized.top_category_gaps(), lazy.top_category_gaps())
    assert_same_rows(materialized.open_gaps(), lazy.open_gaps())
