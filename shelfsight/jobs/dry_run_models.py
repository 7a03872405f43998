"""Deliberately simple stubs of a hosted model, for running the model-backed jobs offline and at no cost."""

import json
import re

from shelfsight.operators.strategy import MICRO_HEADER


def label_by_length(prompt: str) -> str:
    """Return the last digit of the prompt length as the UDC code. Raises on 0 to simulate a 10% failure rate."""
    digit = len(prompt) % 10
    if digit == 0:
        raise RuntimeError("the dry-run model gave no answer")
    return f'{{"udc_code":"{digit}"}}'


def skim_page(prompt: str) -> str:
    """Respond to an extraction prompt with the page's heading, first two prices and first rating."""
    page = prompt.partition("\nPAGE\n")[2]
    heading_match = re.search(r"^# (.+)", page, re.MULTILINE)
    rating_match = re.search(r"\b(\d+(?:[.,]\d+)?)/(?:5|10|100)(?![\d/])", page)
    prices = [
        int(re.sub(r"\D", "", amount))
        for amount in re.findall(r"(\d[\d.,]*) ?(?:đ|₫|VND)(?!\w)", page)[:2]
    ]
    return json.dumps(
        {
            "title": heading_match and heading_match[1],
            "standard_price_vnd": max(prices, default=None),
            "current_price_vnd": min(prices, default=None),
            "rating_score": rating_match and float(rating_match[1].replace(",", ".")),
        }
    )


def follow_ranking(prompt: str) -> str:
    """Respond to a strategy prompt with the first two categories and first three titles listed in its briefs."""
    macro_brief, _, micro_brief = prompt.partition(MICRO_HEADER)
    categories = re.findall(r"^- (.*): Missing \d+ books$", macro_brief, re.MULTILINE)
    return json.dumps(
        {
            "micro_trends": f"The widest gaps are in {' and '.join(categories[:2])}.",
            "top_acquisition_targets": re.findall(
                r"^- (.*) by .* \| .* \| ", micro_brief, re.MULTILINE
            )[:3],
            "strategic_reasoning": "These are the most wanted books that the library lacks.",
        }
    )
