"""Test the model reply queries against a brute-force reference implementation."""

import uuid
from collections import defaultdict
from datetime import timedelta

from shelfsight.operators.replies import validate_extractions
from shelfsight.plans.trial import RUN_AT
from shelfsight.schemas import MODEL_REPLIES
from tests.brute_force.replies import (
    DEMAND_FIELDS,
    advice,
    find_discrepancies,
    validate_extraction,
    label,
    read_task_replies,
    parse_strict_json_object,
)
from tests.support import assert_same_rows, run_sql_definition, read_rows, table, values


def test_validation_reports_reason_and_invalid_fields(answer, data_dir):
    expected = [
        dict(
            zip(
                ["reply_id", "reason", "bad_fields"],
                [reply["reply_id"], *validate_extraction(reply)],
            )
        )
        for reply in read_task_replies(data_dir, "extract")
    ]
    assert_same_rows(answer("validate_replies", data_dir), expected)


def test_duplicate_keys_are_allowed_in_nested_json(spark):
    # Synthetic replies.
    payloads = [
        f'{{"title": "a", "{name}": {{"x": 1, "x": 2}}}}'
        for name in ("is_bestseller", "author")
    ]
    replies_df = table(
        spark,
        MODEL_REPLIES,
        *[{"reply_json": payload, "metrics_json": "{}"} for payload in payloads],
    )
    assert values(validate_extractions(replies_df), "reason", "bad_fields") == [
        (None, []),
        ("invalid", ["author"]),
    ]


def test_ingested_extractions_match_reference(answer, data_dir):
    retries_by_url = dict(
        values(run_sql_definition(data_dir, "frontier_state"), "url", "retry_count")
    )
    expected = []
    for reply in read_task_replies(data_dir, "extract"):
        reason, _, book = validate_extraction(reply)
        retry_count = (retries_by_url.get(reply["subject"]) or 0) + bool(reason)
        outcome = {
            "status": "FAILED" if reason else "VISITED",
            "reason": reason,
            "retry_count": retry_count,
        }
        expected.append(
            {"reply_id": reply["reply_id"], "url": reply["subject"]} | outcome | book
        )
    assert_same_rows(answer("ingest_extraction_replies", data_dir), expected)


def test_discrepancies_compare_parsed_values(answer, data_dir):
    expected = {
        (reply["reply_id"], reply["subject"], name): value_pair
        for reply in read_task_replies(data_dir, "extract")
        for name, value_pair in find_discrepancies(reply).items()
    }
    rows = answer("metric_discrepancies", data_dir)
    actual = {
        (row["reply_id"], row["url"], row["field_name"]): tuple(
            parse_strict_json_object(f'{{"value": {row[column]}}}')["value"]
            for column in ("core_value", "sidecar_value")
        )
        for row in rows
    }
    assert actual == expected
    assert len(rows) == len(expected)


def test_metric_source_counts_match_reference(answer, data_dir):
    counts = defaultdict(lambda: {"from_core": 0, "from_sidecar": 0, "missing": 0})
    for reply in read_task_replies(data_dir, "extract"):
        sources = {
            "from_core": parse_strict_json_object(reply["reply_json"]),
            "from_sidecar": parse_strict_json_object(reply["metrics_json"]),
        }
        for name in DEMAND_FIELDS if None not in sources.values() else []:
            counts[name][
                next(
                    (
                        source
                        for source in sources
                        if sources[source].get(name) is not None
                    ),
                    "missing",
                )
            ] += 1
    assert_same_rows(
        answer("sidecar_yield", data_dir),
        [{"field_name": name} | counts[name] for name in counts],
    )


def test_categorization_uses_earliest_valid_label(answer, data_dir):
    def reply_sort_key(reply):
        return reply["replied_at"] is None, reply["replied_at"] or 0, reply["reply_id"]

    latest_first = sorted(
        read_task_replies(data_dir, "label"), key=reply_sort_key, reverse=True
    )
    earliest_labels = {
        reply["subject"]: label(reply) for reply in latest_first if label(reply)
    }
    expected = [
        {"book_id": book["book_id"], "title": book["title"], "categorized_at": RUN_AT}
        | earliest_labels[book["title"]]
        for book in run_sql_definition(data_dir, "uncategorized_books")
        if book["title"] in earliest_labels
    ]
    assert_same_rows(answer("categorize_from_replies", data_dir), expected)


def test_ingested_insights_match_reference(answer, data_dir):
    expected = []
    for reply in read_task_replies(data_dir, "insight"):
        insight = advice(reply)
        expected.append(
            {
                "reply_id": reply["reply_id"],
                "accepted": bool(insight),
                "trending_categories": insight and insight[0],
                "business_recommendation": insight
                and f"BUY: {', '.join(insight[1])}. REASON: {insight[2]}",
                "analyzed_at": insight and reply["replied_at"],
            }
        )
    rows = answer("ingest_insight_replies", data_dir)
    insight_ids = [row.pop("insight_id") for row in rows]
    assert_same_rows(rows, expected)
    assert [insight_id is not None for insight_id in insight_ids] == values(
        rows, "accepted"
    )
    assert len(
        {uuid.UUID(insight_id) for insight_id in insight_ids if insight_id}
    ) == sum(values(rows, "accepted"))


def test_uptake_finds_first_purchase_within_thirty_days(answer, data_dir):
    catalog_titles = set(values(read_rows(data_dir, "book_observations"), "title"))
    purchases = [
        row
        for row in read_rows(data_dir, "purchase_ledger")
        if row["action"] == "BUY" and row["action_at"]
    ]
    expected = []
    for reply in filter(advice, read_task_replies(data_dir, "insight")):
        start = reply["replied_at"]
        for title in set(advice(reply)[1]):
            purchase_times = [
                purchase["action_at"]
                for purchase in purchases
                if start and purchase["title"] == title
            ]
            bought_at = min(
                (
                    ts
                    for ts in purchase_times
                    if start <= ts <= start + timedelta(hours=720)
                ),
                default=None,
            )
            uptake_fields = {
                "recommended_at": start,
                "in_catalog": title in catalog_titles,
                "bought_at": bought_at,
            }
            expected.append(
                {"reply_id": reply["reply_id"], "title": title} | uptake_fields
            )
    assert_same_rows(answer("recommendation_uptake", data_dir), expected)
