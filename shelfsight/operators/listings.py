"""Extraction of product links and next-page links from stored listing pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.html import page_anchors
from shelfsight.functions.links import (
    to_absolute_url,
    extract_hrefs,
    filter_anchors,
    extract_product_urls,
    parse_link_rule,
)
from shelfsight.operators.frontier import EVENT_COLUMNS, build_queue_events
from shelfsight.operators.graph import shortest_path_lengths
from shelfsight.operators.joins import bitmap_prefilter, skew_join
from shelfsight.sources.shared import materialize_as_parquet

# Pattern for likely product hrefs, and how many of them to sample when a rule matches nothing.
PRODUCT_URL_PATTERN = r"\.html|/p|spid"
SAMPLE_SIZE = 5


def _extract_anchors(pages: DataFrame, rule_col: str) -> DataFrame:
    """Add each page's ``anchors`` and the subset ``matched`` by the rule in ``rule_col``."""
    parsed = pages.withColumns(
        {"anchors": page_anchors("html"), "conditions": parse_link_rule(rule_col)}
    )
    return parsed.withColumn(
        "matched", filter_anchors(F.col("anchors"), F.col("conditions"))
    )


def _seed_fetches(
    seeds: DataFrame, pages: DataFrame, processed: DataFrame | None = None
) -> DataFrame:
    """Return each site's seed URL fetches with their anchors, excluding the (site, fetch) pairs in ``processed``."""
    fetches = skew_join(pages.withColumnRenamed("url", "seed_url"), seeds, "seed_url")
    if processed is not None:
        join_keys = ["site_name", "fetch_id"]
        unprocessed = fetches.drop("html").join(
            processed.select(join_keys).distinct(), join_keys, "left_anti"
        )
        fetches = bitmap_prefilter(
            pages.select("fetch_id", "html"), unprocessed, "fetch_id"
        ).join(unprocessed, "fetch_id")
    return _extract_anchors(fetches, "link_rule")


def listing_links(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the raw hrefs that each site's link rule matches in its seed URL fetches, numbered in page order."""
    links = _seed_fetches(seeds, pages).select(
        "site_name", "fetch_id", F.posexplode(extract_hrefs(F.col("matched")))
    )
    return links.select(
        "site_name",
        "fetch_id",
        (F.col("pos") + 1).alias("link_no"),
        F.col("col").alias("href"),
    )


def discover_product_links(
    seeds: DataFrame, pages: DataFrame, processed: DataFrame | None = None
) -> DataFrame:
    """Build a queue event for each distinct product URL of each fetch, skipping fetches already in ``processed``."""
    urls = F.explode(extract_product_urls(F.col("matched"), F.col("domain")))
    links = _seed_fetches(seeds, pages, processed).withColumn("url", urls)
    return build_queue_events(links, F.col("fetched_at"), F.lit(0)).select(
        "site_name", "fetch_id", *EVENT_COLUMNS
    )


def link_rule_report(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Count matches and links per seed URL fetch. If the rule matches nothing, sample hrefs show the new layout."""
    never_fetched = seeds.join(
        pages.select(F.col("url").alias("seed_url")).distinct(), "seed_url", "left_anti"
    )
    fetches = _seed_fetches(seeds, pages).unionByName(
        never_fetched, allowMissingColumns=True
    )
    sample_hrefs = F.slice(
        F.filter(F.col("anchors.href"), lambda href: href.rlike(PRODUCT_URL_PATTERN)),
        1,
        SAMPLE_SIZE,
    )

    def size_or_zero(items: Column) -> Column:
        return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")

    return fetches.select(
        "site_name",
        "seed_url",
        "fetch_id",
        size_or_zero(F.col("matched")).alias("matched_anchors"),
        size_or_zero(extract_product_urls(F.col("matched"), F.col("domain"))).alias(
            "link_count"
        ),
        F.when(F.array_size("matched") == 0, sample_hrefs)
        .otherwise(F.array())
        .alias("sample_hrefs"),
    )


def _origin(url: Column | str) -> Column:
    """Return the scheme and host of a URL."""
    return F.substring_index(url, "/", 3).alias("origin")


def _site_page_key(url: Column) -> Column:
    return F.struct("site_name", url.alias("url"))


def _next_page_links(
    seeds: DataFrame, pages: DataFrame, fetched_urls: DataFrame
) -> DataFrame:
    """Extract the next-page links that each site's rule matches on every page potentially reachable from that site.

    Each site starts with its own origins and adds another origin only when one of its links points there. This
    avoids a cross join of pages and sites, and the HTML is usually scanned only once.
    """
    rules = (
        seeds.where(F.isnotnull("next_rule"))
        .select("site_name", "domain", "next_rule")
        .distinct()
    )
    entry_urls = seeds.withColumn(
        "url",
        F.explode(F.array("seed_url", to_absolute_url(F.lit("/"), F.col("domain")))),
    )
    seen_origins = pending_origins = materialize_as_parquet(
        entry_urls.select("site_name", _origin("url")).distinct()
    )
    links = None
    while links is None or not pending_origins.isEmpty():
        fetches = skew_join(
            pages.select("url", "html", _origin("url")),
            pending_origins.join(rules, "site_name"),
            "origin",
        )
        targets = _extract_anchors(fetches, "next_rule").withColumn(
            "href", F.explode(extract_hrefs(F.col("matched")))
        )
        source = _site_page_key(F.col("url"))
        target = _site_page_key(to_absolute_url(F.col("href"), F.col("domain")))
        new_links = materialize_as_parquet(
            targets.select(source.alias("source"), target.alias("target")).distinct()
        )
        links = new_links if links is None else links.union(new_links)
        fetched_targets = new_links.select("target.*").join(
            fetched_urls, "url", "left_semi"
        )
        pending_origins = materialize_as_parquet(
            fetched_targets.select("site_name", _origin("url"))
            .distinct()
            .subtract(seen_origins)
        )
        seen_origins = seen_origins.union(pending_origins)
    return links


def pagination_walk(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Return every URL reachable via next-page links, with its ``depth``. Unfetched pages have ``fetch_count`` 0."""
    fetch_counts = materialize_as_parquet(
        pages.groupBy("url").agg(F.count("*").alias("fetch_count"))
    )
    start_nodes = seeds.select(_site_page_key(F.col("seed_url")).alias("node"))
    reachable = shortest_path_lengths(
        start_nodes, _next_page_links(seeds, pages, fetch_counts)
    ).select("node.*", "depth")
    return (
        reachable.join(fetch_counts, "url", "left")
        .fillna(0)
        .select("site_name", "url", "depth", "fetch_count")
    )
