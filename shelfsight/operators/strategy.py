"""Purchase recommendations. Inputs are the top-ranked category and book gaps, so collected lists stay small."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.numbers import plain_decimal
from shelfsight.functions.text import fill_template, words
from shelfsight.operators.insights import format_recommendation
from shelfsight.operators.ranking import top_n
from shelfsight.operators.terms import drop_stop_words

# Text templates for the macro and micro briefs.
MACRO_HEADER = "MACRO CATEGORY GAPS (Highest Volume Missing):"
MACRO_LINE_TEMPLATE = "- {category}: Missing {collection_gap_volume} books"
MICRO_HEADER = "MICRO BOOK GAPS (Top 50 Priority Targets):"
MICRO_LINE_TEMPLATE = (
    "- {title} by {author_name} | {category} | {publish_date} {tag} {demand}"
)
BESTSELLER_TAG = "[BESTSELLER]"
REVIEWS_TEMPLATE = "({review_count} reviews, {stars} stars)"
NO_REVIEWS_TEXT = "(New/No Reviews)"
NO_CATEGORY = "None"


def _collect_in_rank_order(value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("rank", value.alias("value"))))["value"]


def _format_brief(
    kind: str, header: str, df: DataFrame, line_template: str
) -> DataFrame:
    lines = F.concat(
        F.array(F.lit(header)),
        _collect_in_rank_order(fill_template(line_template)),
        F.array(F.lit("")),
    )
    return df.agg(F.lit(kind).alias("kind"), F.array_join(lines, "\n").alias("brief"))


def gap_briefs(category_gaps: DataFrame, candidates: DataFrame) -> DataFrame:
    """Format the gaps as two text briefs for a strategist: ``macro`` for categories and ``micro`` for books."""
    formatted = candidates.withColumn(
        "stars", plain_decimal(F.col("rating_score"))
    ).withColumns(
        {
            "category": F.coalesce("category", F.lit(NO_CATEGORY)),
            "tag": F.when(F.col("is_bestseller"), BESTSELLER_TAG),
            "demand": F.when(F.col("review_count") == 0, NO_REVIEWS_TEXT).otherwise(
                fill_template(REVIEWS_TEMPLATE)
            ),
        }
    )
    macro_brief = _format_brief(
        "macro", MACRO_HEADER, category_gaps, MACRO_LINE_TEMPLATE
    )
    return macro_brief.union(
        _format_brief("micro", MICRO_HEADER, formatted, MICRO_LINE_TEMPLATE)
    )


def acquisition_targets(
    category_gaps: DataFrame, candidates: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top purchase candidates, ranked by bestseller status, then category gap, then review count."""
    gaps = category_gaps.select(
        "category", F.col("collection_gap_volume").alias("category_gap")
    )
    enriched = (
        candidates.drop("rank")
        .join(gaps, "category", "left")
        .fillna({"category_gap": 0})
    )
    order_by = [
        *map(F.desc, ["is_bestseller", "category_gap", "review_count", "publish_date"]),
        "title",
    ]
    reason = F.concat(
        F.when(F.col("is_bestseller"), "a bestseller").otherwise("a title"),
        fill_template(
            " with {review_count} reviews and a category gap of {category_gap} books"
        ),
    )
    return top_n(enriched, order_by, limit).select(
        "rank",
        "title",
        "category",
        "category_gap",
        "review_count",
        "is_bestseller",
        reason.alias("reason"),
    )


def micro_trends(candidates: DataFrame, terms: DataFrame, limit: int = 2) -> DataFrame:
    """Return the most frequent (category, title word) pairs that are shared by at least two candidates."""
    tokens = candidates.where(F.isnotnull("category")).withColumn(
        "word", F.explode(F.array_distinct(words("title")))
    )
    word_counts = (
        drop_stop_words(tokens, terms)
        .groupBy("category", "word")
        .agg(F.count("*").alias("book_count"))
    )
    return top_n(
        word_counts.where(F.col("book_count") >= 2),
        [F.desc("book_count"), "category", "word"],
        limit,
    )


def build_buying_report(
    category_gaps: DataFrame, candidates: DataFrame, terms: DataFrame
) -> DataFrame:
    """Build a one-row report of ``targets``, trends and a recommendation; empty if either gap input is empty."""
    niches = _collect_in_rank_order(
        fill_template(
            "{book_count} wanted titles in {category} share the word '{word}'."
        )
    )
    trends = micro_trends(candidates, terms).agg(
        F.when(F.count("*") > 0, F.array_join(niches, " ")).otherwise(
            "No niche stands out among the candidates."
        )
    )
    target_summary = acquisition_targets(category_gaps, candidates).agg(
        _collect_in_rank_order(F.col("title")).alias("targets"),
        F.array_join(
            _collect_in_rank_order(fill_template("{title} is {reason}.")), " "
        ).alias("reasoning"),
    )
    return target_summary.where(
        (F.size("targets") > 0) & category_gaps.exists()
    ).select(
        "targets",
        trends.scalar().alias("trending_categories"),
        format_recommendation(F.col("targets"), F.col("reasoning")).alias(
            "business_recommendation"
        ),
    )
