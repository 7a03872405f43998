"""Table names, explicit schemas and shared constants. Input schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

FRONTIER = "crawl_frontier"
OBSERVATIONS = "book_observations"
CATEGORIES = "book_categories"
LEDGER = "purchase_ledger"
HOLDINGS = "library_holdings"
INSIGHTS = "market_insights"
WAREHOUSE_TABLES = (FRONTIER, OBSERVATIONS, CATEGORIES, LEDGER, HOLDINGS, INSIGHTS)

SELECTION = "checkout_selection"
LISTING_PAGES = "listing_pages"
PRODUCT_PAGES = "product_pages"
MODEL_REPLIES = "model_replies"
SITES = "shop_sites"
RULE_TERMS = "rule_terms"
DOCUMENTS = "documents"

# URL statuses in lifecycle order. When event timestamps tie, the later status takes precedence.
URL_STATUSES = UNVISITED, IN_PROGRESS, FAILED, VISITED = (
    "UNVISITED",
    "IN_PROGRESS",
    "FAILED",
    "VISITED",
)
BUY, RETURN = "BUY", "RETURN"


def table_schema(*required: str, **columns: DataType) -> StructType:
    """Build a schema from the given columns, in order. Columns named in ``required`` are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


_FETCH_SCHEMA = table_schema(
    "fetch_id", "url", fetch_id=LONG, url=STRING, fetched_at=TIMESTAMP, html=STRING
)

SCHEMAS = {
    FRONTIER: table_schema(
        "url",
        url=STRING,
        domain=STRING,
        status=STRING,
        discovered_at=TIMESTAMP,
        last_visited_at=TIMESTAMP,
        retry_count=LONG,
    ),
    OBSERVATIONS: table_schema(
        title=STRING,
        author=STRING,
        publisher=STRING,
        publish_date=STRING,
        cover_type=STRING,
        page_count=LONG,
        standard_price_vnd=LONG,
        current_price_vnd=LONG,
        overview=STRING,
        keywords=STRING_ARRAY,
        extracted_at=TIMESTAMP,
        rating_score=DOUBLE,
        review_count=LONG,
        is_bestseller=BOOLEAN,
    ),
    CATEGORIES: table_schema(
        book_id=STRING, udc_code=STRING, udc_name=STRING, categorized_at=TIMESTAMP
    ),
    LEDGER: table_schema(title=STRING, action=STRING, action_at=TIMESTAMP),
    HOLDINGS: table_schema(title=STRING, owned_copies=LONG),
    INSIGHTS: table_schema(
        trending_categories=STRING,
        business_recommendation=STRING,
        analyzed_at=TIMESTAMP,
        insight_id=STRING,
    ),
    SELECTION: table_schema(title=STRING, checked=BOOLEAN),
    LISTING_PAGES: _FETCH_SCHEMA,
    PRODUCT_PAGES: _FETCH_SCHEMA,
    MODEL_REPLIES: table_schema(
        "reply_id",
        "task",
        reply_id=LONG,
        task=STRING,
        subject=STRING,
        replied_at=TIMESTAMP,
        reply_json=STRING,
        metrics_json=STRING,
    ),
    SITES: table_schema("site_name", site_name=STRING, config_json=STRING),
    RULE_TERMS: table_schema(term=STRING, kind=STRING, maps_to=STRING, weight=LONG),
    DOCUMENTS: table_schema("doc_id", doc_id=LONG, text=STRING),
}

OBSERVATION_COLUMNS = tuple(SCHEMAS[OBSERVATIONS].names)
BOOK_FIELDS = tuple(name for name in OBSERVATION_COLUMNS if name != "extracted_at")
DEMAND_METRICS = ("rating_score", "review_count", "is_bestseller")
