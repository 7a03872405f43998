"""SQL definitions of the twelve views, which can be stored in a metastore for other sessions and tools.

Sort orders, placeholders and thresholds come from the operators, and tests verify that each view matches its operator.
``{db}`` is replaced with the database name.
"""

from shelfsight.functions.numbers import ALERT_DISCOUNT_PERCENT
from shelfsight.operators.books import PLACEHOLDERS, RECENCY_ORDER
from shelfsight.operators.dashboard import TOP_BOOK_COLUMNS
from shelfsight.operators.gaps import BOOK_GAP_COLUMNS
from shelfsight.operators.subjects import UDC_CLASSES
from shelfsight.schemas import OBSERVATION_COLUMNS

_COALESCED_COLUMNS_SQL = ", ".join(
    (
        f"coalesce(newest.{name}, {PLACEHOLDERS[name]!r}) AS {name}"
        if name in PLACEHOLDERS
        else f"newest.{name}"
    )
    for name in OBSERVATION_COLUMNS[1:]
)


def _build_dimension_sql(dimension: str, value_expr: str) -> str:
    return f"""
        SELECT md5(name) AS {dimension}_id, name AS {dimension}_name
        FROM (SELECT {value_expr} AS name FROM {{db}}.clean_books) WHERE name IS NOT NULL GROUP BY name"""


def _build_top_100_sql(
    columns: tuple[str, ...], filter_clause: str, order_by: str
) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {order_by}) AS rank, {", ".join(columns)}
        FROM (SELECT * FROM {{db}}.master_catalog {filter_clause} ORDER BY {order_by} LIMIT 100)"""


VIEWS = {
    "clean_books": f"""
        SELECT title, {_COALESCED_COLUMNS_SQL}
        FROM (
            SELECT title, max(struct({", ".join(RECENCY_ORDER)})) AS newest
            FROM {{db}}.book_observations WHERE title IS NOT NULL GROUP BY title)""",
    "udc_taxonomy": f"SELECT * FROM VALUES {', '.join(map(repr, UDC_CLASSES.items()))} AS classes(udc_code, udc_name)",
    "dim_authors": _build_dimension_sql("author", "author"),
    "dim_publishers": _build_dimension_sql("publisher", "publisher"),
    "dim_keywords": _build_dimension_sql("keyword", "explode(keywords)"),
    "bridge_book_keywords": """
        SELECT md5(title) AS book_id, explode(transform(array_compact(keywords), word -> md5(word))) AS keyword_id
        FROM {db}.clean_books""",
    "fact_inventory": """
        SELECT md5(title) AS book_id, title, md5(author) AS author_id, md5(publisher) AS publisher_id,
            * EXCEPT (title, author, publisher, keywords, extracted_at)
        FROM {db}.clean_books""",
    "master_catalog": """
        SELECT md5(title) AS book_id, title, author AS author_name, publisher AS publisher_name,
            label.udc_code, label.udc_name AS category, label.categorized_at,
            publish_date, standard_price_vnd, current_price_vnd,
            zeroifnull(rating_score) AS rating_score, zeroifnull(review_count) AS review_count,
            is_bestseller IS TRUE AS is_bestseller,
            if(size(array_compact(keywords)) > 0, array_join(sort_array(keywords), ', '), NULL) AS all_keywords
        FROM {db}.clean_books
        LEFT JOIN (
            SELECT book_id AS labelled, max(struct(categorized_at, udc_code, udc_name)) AS label
            FROM {db}.book_categories GROUP BY book_id) ON labelled = md5(title)""",
    "category_gaps": """
        SELECT category, count(*) AS total_market_supply, count(held) AS library_owned_count,
            count_if(held IS NULL) AS collection_gap_volume
        FROM {db}.master_catalog
        LEFT JOIN (SELECT DISTINCT title AS held FROM {db}.library_holdings) ON held = title
        WHERE category IS NOT NULL GROUP BY category""",
    "book_gaps": _build_top_100_sql(
        BOOK_GAP_COLUMNS,
        "ANTI JOIN (SELECT DISTINCT title FROM {db}.library_holdings) USING (title)",
        "is_bestseller DESC, review_count DESC, publish_date DESC, title",
    ),
    "top_books": _build_top_100_sql(
        TOP_BOOK_COLUMNS,
        "WHERE is_bestseller OR review_count > 0",
        "is_bestseller DESC, review_count DESC, rating_score DESC, title",
    ),
    "discount_alerts": f"""
        SELECT title, author_name, category, standard_price_vnd, current_price_vnd, bigint(saved) AS savings_vnd,
            ((saved * 2000 + listed) div (listed * 2)) / 10 AS discount_percentage, categorized_at AS deal_spotted_at
        FROM (
            SELECT *, CAST(standard_price_vnd AS DECIMAL(20, 0)) AS listed, listed - current_price_vnd AS saved
            FROM {{db}}.master_catalog WHERE current_price_vnd > 0)
        WHERE saved > 0 AND saved * 100 >= listed * {ALERT_DISCOUNT_PERCENT}
        ORDER BY discount_percentage DESC, title""",
}
