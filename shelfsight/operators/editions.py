"""Entity resolution for titles of the same work: spelling variants, editions and typos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.text import fold_title
from shelfsight.operators.books import PLACEHOLDERS
from shelfsight.operators.gaps import with_title_flag, exclude_titles
from shelfsight.operators.graph import connected_components
from shelfsight.operators.joins import skew_join
from shelfsight.operators.ranking import top_n
from shelfsight.operators.similarity import edit_distance_join
from shelfsight.sources.shared import materialize

EDITION_COLUMNS = ("title", "author", "overview")
WORK_GAP_COLUMNS = ("is_bestseller", "review_count", "title", "author_name", "category")
# Shorter overviews and titles produce too many false matches.
MIN_OVERVIEW_LENGTH = 20
MIN_TITLE_LENGTH = 8


def edition_groups(books: DataFrame) -> DataFrame:
    """Group books transitively by matching normalized title, or by matching known author and overview.

    Books that share a match key are linked to the minimum title for that key rather than pairwise, so the number of
    edges stays linear in the number of duplicates.
    """
    has_content_key = ~F.col("author").isin("", PLACEHOLDERS["author"]) & (
        F.length("overview") >= MIN_OVERVIEW_LENGTH
    )
    title_key = F.concat(F.lit("title:"), F.nullif(fold_title("title"), F.lit("")))
    content_key = F.when(has_content_key, F.to_json(F.array("author", "overview")))
    key_hashes = F.array(
        *[F.unhex(F.sha2(key, 256)) for key in (title_key, content_key)]
    )
    keyed_books = materialize(books.select("title", key_hashes.alias("traits")))
    match_keys = keyed_books.select(
        F.col("title").alias("source"), F.explode("traits").alias("trait")
    ).dropna()
    representatives = match_keys.groupBy("trait").agg(
        F.min("source").alias("target"), F.count("*").alias("books")
    )
    components = connected_components(
        skew_join(match_keys, representatives.where(F.col("books") > 1), "trait")
    )
    return keyed_books.join(
        components.withColumnRenamed("node", "title"), "title", "left"
    ).select(
        "title",
        F.coalesce("component", "title").alias("group_title"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def work_gaps(
    catalog: DataFrame, groups: DataFrame, library_titles: DataFrame, limit: int = 100
) -> DataFrame:
    """Rank works with no edition in the library by demand, representing each by its highest-demand edition."""
    editions = with_title_flag(catalog, library_titles, "in_library").join(
        groups, "title"
    )
    demand_order = F.struct(
        ~F.col("is_bestseller"), F.bitwise_not("review_count"), "title"
    )
    top_edition = F.min_by(F.struct(*WORK_GAP_COLUMNS), demand_order).alias("best")
    works = editions.groupBy("group_title", "group_size").agg(
        top_edition, F.bool_or("in_library").alias("in_library")
    )
    missing_works = works.where(~F.col("in_library")).select(
        "best.*", F.col("group_size").alias("edition_count")
    )
    ranked = top_n(
        missing_works, [F.desc("is_bestseller"), F.desc("review_count"), "title"], limit
    )
    return ranked.select(
        "rank",
        "title",
        "author_name",
        "category",
        "review_count",
        "is_bestseller",
        "edition_count",
    )


def fuzzy_match_holdings(
    holdings: DataFrame, books: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Pair inventory titles that have no exact match with all market titles within ``max_edits`` edits.

    Edit distance is measured between normalized titles.
    """

    def normalize_titles(
        df: DataFrame, title_col: str, normalized_col: str
    ) -> DataFrame:
        titles = materialize(
            df.select(
                F.col("title").alias(title_col),
                fold_title("title").alias(normalized_col),
            )
        )
        return titles.where(F.length(normalized_col) >= MIN_TITLE_LENGTH)

    unmatched = normalize_titles(
        exclude_titles(holdings.select("title").dropna().distinct(), books),
        "held_title",
        "pattern",
    )
    matches = edit_distance_join(
        unmatched, normalize_titles(books, "market_title", "text"), max_edits
    )
    pairs = skew_join(matches, unmatched, "pattern")
    return pairs.select(
        "held_title", "market_title", F.col("distance").alias("edit_distance")
    )
