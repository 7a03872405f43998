"""Test the listing and product page queries against a brute-force reference implementation."""

from functools import cache

import pytest

from tests.brute_force import pages
from tests.support import assert_same_rows, run_sql_definition

read_pages = cache(pages.read_pages)
read_listings = cache(pages.read_listings)


@pytest.mark.parametrize("name", ["stream_extract"])
def test_extraction_processes_all_pending_urls(answer, data_dir, name):
    expected = pages.extract(
        run_sql_definition(data_dir, "pending_urls"), read_pages(data_dir)
    )
    assert_same_rows(answer(name, data_dir), expected)


@pytest.mark.parametrize(
    "name", ["listing_links", "harvest_links", "link_rule_report", "pagination_walk"]
)
def test_listing_query_matches_reference(answer, data_dir, name):
    assert_same_rows(answer(name, data_dir), read_listings(data_dir)[name])


def test_streaming_harvest_matches_reference(answer, data_dir):
    assert_same_rows(
        answer("stream_harvest", data_dir), read_listings(data_dir)["harvest_links"]
    )
