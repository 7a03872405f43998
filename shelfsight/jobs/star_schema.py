"""Publish the dimensional model as materialized tables."""

from pyspark.sql import DataFrame

from shelfsight.market import Market
from shelfsight.operators import star
from shelfsight.operators.subjects import build_taxonomy
from shelfsight.sources.shared import materialize
from shelfsight.sources.warehouse import Warehouse

STAR_SCHEMA = "star_schema"


def publish_star_schema(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the six tables from one snapshot of the books, validate their keys, and return the published tables.

    The previous release is replaced atomically. Nothing is published if there are duplicate or orphaned keys.
    """
    books = materialize(Market(warehouse).books())
    tables = {
        "dim_authors": star.dim_authors(books),
        "dim_publishers": star.dim_publishers(books),
        "dim_keywords": star.dim_keywords(books),
        "udc_taxonomy": build_taxonomy(warehouse.spark),
        "bridge_book_keywords": star.bridge_book_keywords(books),
        "fact_inventory": star.fact_inventory(books),
    }
    releases = warehouse.releases(STAR_SCHEMA)
    with releases.publish() as release:
        if violations := star.find_key_violations(release.write_all(tables)).take(5):
            raise ValueError(f"the star schema has broken keys, such as {violations}")
    published = releases.current()
    return {name: published.read(name, table.schema) for name, table in tables.items()}
