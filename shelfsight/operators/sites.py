"""Parse and validate the crawl configuration: one JSON object per site with its domain, seed URLs and selectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.json_values import (
    as_text,
    parse_string_array,
    build_variant_schema,
    with_json_object,
)
from shelfsight.schemas import table_schema


def validate_sites(sites: DataFrame) -> DataFrame:
    """Parse each site's settings and report the first validation error in ``problem``, which is null if valid."""
    parsed = with_json_object(
        sites, "config", "config_json", build_variant_schema(["domain", "seed_urls"])
    )
    rules_schema = table_schema(
        selectors=build_variant_schema(["book_link", "next_page_button"])
    )
    settings = with_json_object(
        parsed, "rules", "config_json", rules_schema
    ).withColumns(
        {
            "domain": as_text(F.col("config.domain")),
            "seed_urls": parse_string_array(F.col("config.seed_urls")),
            "link_rule": as_text(F.col("rules.selectors.book_link")),
            "next_rule": as_text(F.col("rules.selectors.next_page_button")),
        }
    )
    error = (
        F.when(F.isnull("config"), "its configuration is not a JSON object")
        .when(F.isnull("domain"), "it has no domain")
        .when(F.isnull("seed_urls"), "it has no list of start URLs")
        .when(F.isnull("link_rule"), "it has no rule for book links")
    )
    return settings.select(
        "site_name",
        "seed_urls",
        "domain",
        "link_rule",
        "next_rule",
        error.alias("problem"),
    )


def site_seeds(validated_sites: DataFrame) -> DataFrame:
    """Return one row per valid site and distinct seed URL."""
    seed_url = F.explode(F.array_distinct(F.array_compact("seed_urls"))).alias(
        "seed_url"
    )
    return validated_sites.where(F.isnull("problem")).select(
        "site_name", seed_url, "domain", "link_rule", "next_rule"
    )
