"""Link rule matching and URL normalization.

A link rule is a CSS selector: ``a.CLASS``, or ``a`` followed by one or more ``[href*='TEXT']``. Any other selector
matches nothing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASS_SELECTOR_PATTERN = r"\Aa\.([-\w\P{ASCII}]+)\z"
HREF_SELECTOR_PATTERN = r"\[href\*='([^']*)'\]"


def parse_link_rule(rule: Column | str) -> Column:
    """Parse a rule into a struct with either a ``css_class`` or an ``href_parts`` array; the other field is null."""
    is_href_rule = F.regexp_like(rule, F.lit(rf"\Aa(?:{HREF_SELECTOR_PATTERN})+\z"))
    return F.struct(
        F.nullif(F.regexp_extract(rule, CLASS_SELECTOR_PATTERN, 1), F.lit("")).alias(
            "css_class"
        ),
        F.when(
            is_href_rule, F.regexp_extract_all(rule, F.lit(HREF_SELECTOR_PATTERN), 1)
        ).alias("href_parts"),
    )


def filter_anchors(anchors: Column, conditions: Column) -> Column:
    """Return the anchors that match a parsed rule's conditions, in page order."""
    return F.filter(
        anchors,
        lambda anchor: F.array_contains(anchor["classes"], conditions["css_class"])
        | F.forall(
            conditions["href_parts"], lambda part: anchor["href"].contains(part)
        ),
    )


def extract_hrefs(anchors: Column) -> Column:
    """Return the anchors' non-empty hrefs."""
    return F.filter(anchors["href"], lambda href: href != "")


def to_absolute_url(href: Column, domain: Column) -> Column:
    """Resolve ``//host/path`` and ``/path`` to absolute URLs, leaving other hrefs unchanged."""
    return (
        F.when(href.startswith("//"), F.concat(F.lit("https:"), href))
        .when(href.startswith("/"), F.concat(F.lit("https://"), domain, href))
        .otherwise(href)
    )


def extract_product_urls(anchors: Column, domain: Column) -> Column:
    """Return the anchors' distinct URLs after stripping query strings, which are only used for click tracking."""
    urls = F.transform(
        extract_hrefs(anchors),
        lambda href: F.substring_index(to_absolute_url(href, domain), "?", 1),
    )
    return F.array_remove(F.array_distinct(urls), "")
