"""Row-by-row reference validation of model replies, using the standard library's JSON parser."""

import json
import re
from decimal import Decimal

from tests.brute_force.pages import BOOK, normalize_rating
from tests.support import read_rows

DEMAND_FIELDS = BOOK[-3:]
INTEGER_FIELDS = [
    "page_count",
    "standard_price_vnd",
    "current_price_vnd",
    "review_count",
]


def read_task_replies(data_dir, task):
    return [
        reply for reply in read_rows(data_dir, "model_replies") if reply["task"] == task
    ]


def parse_strict_json_object(text):
    try:
        value = json.loads(text, parse_float=Decimal, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _is_numeric(value, pattern):
    return (
        type(value) in (int, Decimal)
        or isinstance(value, str)
        and re.fullmatch(pattern, value)
    )


def _is_text_list(value):
    return isinstance(value, list) and all(isinstance(item, str) for item in value)


def _is_valid_field(name, value):
    if name in INTEGER_FIELDS:
        return (
            _is_numeric(value, "[+-]?[0-9]+")
            and Decimal(value) == int(value)
            and -(2**63) <= int(value) < 2**63
        )
    if name == "rating_score":
        return _is_numeric(value, r"[+-]?[0-9]+(\.[0-9]+)?")
    return name == "is_bestseller" or (
        _is_text_list(value) if name == "keywords" else isinstance(value, str)
    )


def validate_extraction(reply):
    """Return the rejection reason (None if valid), the invalid field names and the parsed observation."""
    null_record = dict.fromkeys([*BOOK, "extracted_at"])
    core = parse_strict_json_object(reply["reply_json"])
    sidecar = parse_strict_json_object(reply["metrics_json"])
    if core is None or sidecar is None:
        return "bad_json", [], null_record
    raw_fields = [
        *((name, sidecar.get(name)) for name in DEMAND_FIELDS),
        *((name, core.get(name)) for name in null_record),
    ]
    book = {name: value for name, value in raw_fields if value is not None}
    invalid_fields = sorted(
        name for name, value in book.items() if not _is_valid_field(name, value)
    )
    if invalid_fields or "title" not in book:
        return "invalid" if invalid_fields else "no_title", invalid_fields, null_record
    book |= {name: int(book[name]) for name in INTEGER_FIELDS if name in book}
    if "rating_score" in book:
        book["rating_score"] = normalize_rating(float(book["rating_score"]))
    raw_flag = book.get("is_bestseller")
    overrides = {
        "is_bestseller": bool(raw_flag) and str(raw_flag).lower() != "false",
        "extracted_at": reply["replied_at"],
    }
    return None, [], null_record | book | overrides


def find_discrepancies(reply):
    core = parse_strict_json_object(reply["reply_json"]) or {}
    sidecar = parse_strict_json_object(reply["metrics_json"]) or {}
    value_pairs = {name: (core.get(name), sidecar.get(name)) for name in DEMAND_FIELDS}
    return {
        name: pair
        for name, pair in value_pairs.items()
        if None not in pair and pair[0] != pair[1]
    }


def label(reply):
    payload = parse_strict_json_object(reply["reply_json"]) or {}
    code = payload.get("udc_code")
    name = payload.get("udc_name")
    if code and isinstance(code, str) and isinstance(name, str | None):
        return {"reply_id": reply["reply_id"], "udc_code": code, "udc_name": name}
    return None


def advice(reply):
    """Return (trends, targets, reasoning), or None if the reply is invalid."""
    payload = parse_strict_json_object(reply["reply_json"]) or {}
    trends, targets, reasoning = map(
        payload.get, ["micro_trends", "top_acquisition_targets", "strategic_reasoning"]
    )
    return (
        (trends, targets, reasoning)
        if targets and _is_text_list(targets) and _is_text_list([trends, reasoning])
        else None
    )
