"""Rule-based extraction of book records from page text. Every field is parsed row by row, without a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.functions import page_fields
from shelfsight.functions.numbers import normalize_rating
from shelfsight.operators.pages import TEXT_BUDGETS, latest_fetches, read_pages
from shelfsight.operators.terms import Lexicon
from shelfsight.schemas import BOOK_FIELDS, FAILED, VISITED

LABELLED_FIELDS = ("author", "publisher", "publish_date", "cover_type", "page_count")
OUTCOME_COLUMNS = ("url", "status", "reason", "retry_count")


def _first_field_value(entries: Column, lexicon: Lexicon, field: str) -> Column:
    """Return the value of the first entry whose label maps to ``field``."""
    return F.get(
        F.filter(entries, lambda entry: lexicon.is_label(entry["label"], field)), 0
    )["value"]


def with_attributes(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the title from the main heading, and the attributes from labelled table rows and list items."""
    lines = F.filter(
        page_fields.extract_labelled_lines(F.col("markdown")),
        lambda line: line["value"] != "",
    )
    parsed = texts.withColumns(
        {"title": page_fields.extract_main_heading(F.col("markdown")), "lines": lines}
    )
    extracted = parsed.withColumns(
        {
            field: _first_field_value(F.col("lines"), lexicon, field)
            for field in LABELLED_FIELDS
        }
    )
    cover_type = lexicon.cover(F.col("cover_type"))
    page_count = page_fields.extract_first_number(F.col("page_count"))
    return extracted.withColumns(
        {"cover_type": cover_type, "page_count": page_count}
    ).drop("lines")


def with_summary(
    texts: DataFrame, lexicon: Lexicon, max_sentences: int = 3, max_keywords: int = 5
) -> DataFrame:
    """Add ``overview`` and ``keywords`` from the first section with a description heading.

    The overview is the section's leading sentences. The keywords are its most frequent words excluding stop words,
    with ties broken in code point order. Frequencies are computed as run lengths in the sorted word array.
    """
    description = _first_field_value(
        page_fields.extract_sections(F.col("markdown")), lexicon, "overview"
    )
    overview = F.when(
        F.col("description") != "",
        page_fields.extract_leading_sentences(F.col("description"), max_sentences),
    )
    sorted_words = F.sort_array(lexicon.content_words("description"))
    run_ends = F.transform(
        "words", lambda word, i: F.when(~word.eqNullSafe(F.get("words", i + 1)), i + 1)
    )

    def build_sort_key(run_end: Column, run_index: Column) -> Column:
        return F.struct(
            F.zeroifnull(F.get("ends", run_index - 1)) - run_end,
            F.get("words", run_end - 1).alias("word"),
        )

    return (
        texts.withColumn("description", F.coalesce(description, F.lit("")))
        .withColumns({"overview": overview, "words": sorted_words})
        .withColumn("ends", F.array_compact(run_ends))
        .withColumn(
            "keywords",
            F.slice(F.sort_array(F.transform("ends", build_sort_key)), 1, max_keywords)[
                "word"
            ],
        )
        .drop("description", "words", "ends")
    )


def with_prices(texts: DataFrame) -> DataFrame:
    """Add the higher of a page's first two amounts as the list price and the lower as the sale price."""
    extracted = texts.withColumn(
        "amounts", page_fields.leading_amounts(F.col("markdown"))
    )
    prices = {
        "standard_price_vnd": F.array_max("amounts"),
        "current_price_vnd": F.array_min("amounts"),
    }
    return extracted.withColumns(prices).drop("amounts")


def with_demand(texts: DataFrame) -> DataFrame:
    """Add the rating, review count and bestseller flag, each coalesced from two sources.

    The ``core`` value comes from the pruned Markdown. If it is null, the ``sidecar`` value is used instead. That comes
    from the unpruned snapshot, which still includes the page header.
    """
    extractors = {
        "rating": page_fields.rating,
        "reviews": page_fields.review_count,
        "badge": page_fields.badge,
    }
    sources = {"core": F.col("markdown"), "sidecar": F.col("snapshot")}
    candidates = {
        f"{source}_{name}": extract(text)
        for name, extract in extractors.items()
        for source, text in sources.items()
    }
    return texts.withColumns(candidates).withColumns(
        {
            "rating_score": normalize_rating(
                F.coalesce("core_rating", "sidecar_rating")
            ),
            "review_count": F.coalesce("core_reviews", "sidecar_reviews"),
            "is_bestseller": F.coalesce("core_badge", "sidecar_badge", F.lit(False)),
        }
    )


def extract_book_records(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add all book fields to page texts."""
    return with_summary(
        with_attributes(with_demand(with_prices(texts)), lexicon), lexicon
    )


def validate_pages(
    pages: DataFrame, budgets: Mapping[str, int] = TEXT_BUDGETS
) -> DataFrame:
    """Return each fetch's snapshot and Markdown, with a failure ``reason`` if the page is missing, blocked or empty."""
    reason = (
        F.when(F.isnull("markdown"), "no_page")
        .when(page_fields.is_blocked(F.col("page_title")), "blocked")
        .when(F.col("markdown") == "", "empty")
    )
    texts = read_pages(pages, "page_title", "snapshot", "markdown", budgets=budgets)
    return texts.select(
        "fetch_id", "url", "snapshot", "markdown", reason.alias("reason")
    )


def with_status(records: DataFrame, fields: Sequence[str] = BOOK_FIELDS) -> DataFrame:
    """Mark records with a ``reason`` as failed and null out their ``fields``. Mark all others as visited."""
    is_failed = F.isnotnull("reason")
    masked_fields = {name: F.when(~is_failed, F.col(name)) for name in fields}
    return records.withColumns(
        {"status": F.when(is_failed, FAILED).otherwise(VISITED), **masked_fields}
    )


def increment_retry_counts(attempts: DataFrame) -> DataFrame:
    """Increment the retry count of failed attempts."""
    return attempts.withColumn(
        "retry_count",
        F.coalesce("retry_count", F.lit(0)) + F.isnotnull("reason").cast("int"),
    )


def resolve_claim_outcomes(claims: DataFrame, records: DataFrame) -> DataFrame:
    """Join claims to extracted records to get their outcomes. Claims with no fetched page fail with ``no_page``."""
    attempts = claims.select("url", "domain", "retry_count").join(
        records, "url", "left"
    )
    attempts = attempts.withColumn(
        "reason", F.when(F.isnull("fetch_id"), "no_page").otherwise(F.col("reason"))
    )
    return increment_retry_counts(with_status(attempts)).select(
        *OUTCOME_COLUMNS, *BOOK_FIELDS, "domain"
    )


def extract_by_rule(claims: DataFrame, pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each claimed URL's outcome and book record from its latest fetch. A bad page fails only its own URL."""
    records = extract_book_records(
        validate_pages(latest_fetches(pages, claims)), Lexicon(terms)
    )
    reason = F.coalesce("reason", F.when(F.isnull("title"), "no_title"))
    return resolve_claim_outcomes(claims, records.withColumn("reason", reason))
