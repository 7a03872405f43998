"""Test the jobs that call a model, using stub models with synthetic replies."""

import json

import pytest
from shelfsight.plans import replies as queries
from tests.brute_force import pages
from tests.support import run_sql_definition, collect_rows, table, values


def test_model_receives_exactly_the_usable_pages(spark, data_dir):
    parsed_pages = [
        page | {"url": page["fetch_id"]} for page in pages.read_pages(data_dir)
    ]
    rule_results = pages.extract(
        [{"url": page["url"], "retry_count": 0} for page in parsed_pages], parsed_pages
    )
    model_results = queries.model_extract_books(spark, data_dir)
    outcome_cols = ("status", "reason", "title")
    assert sorted(values(model_results, "fetch_id", *outcome_cols)) == sorted(
        values(rule_results, "url", *outcome_cols)
    )


def test_strategy_prompt_includes_gap_briefs(spark, data_dir):
    def echo_model(prompt):
        return json.dumps(
            {
                "micro_trends": prompt,
                "top_acquisition_targets": ["A", "B"],
                "strategic_reasoning": "r",
            }
        )

    reports = collect_rows(queries.model_strategy_report(spark, data_dir, echo_model))
    assert len(reports) == bool(run_sql_definition(data_dir, "open_gaps"))
    for report in reports:
        assert report["business_recommendation"] == "BUY: A, B. REASON: r"
        for brief in values(run_sql_definition(data_dir, "gap_briefs"), "brief"):
            assert brief in report["trending_categories"]


def test_dry_run_strategy_model_selects_top_ranked_candidates(spark, folders):
    ranked_gaps = sorted(
        values(run_sql_definition(folders["sample"], "open_gaps"), "rank", "title")
    )
    reports = queries.model_strategy_report(spark, folders["sample"])
    assert values(reports, "targets") == [[title for _, title in ranked_gaps[:3]]]
