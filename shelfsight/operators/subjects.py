"""Subject classification: the taxonomy, the backlog of unlabelled books, term-based scoring and label audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.functions.text import surrogate_key, words
from shelfsight.operators.joins import skew_join

# The top level of the Universal Decimal Classification. Class 4 is vacant.
UDC_CLASSES = {
    "0": "Science and Knowledge. Computer Science",
    "1": "Philosophy. Psychology",
    "2": "Religion. Theology",
    "3": "Social Sciences",
    "5": "Mathematics. Natural Sciences",
    "6": "Applied Sciences. Medicine. Technology",
    "7": "The Arts. Recreation. Entertainment. Sport",
    "8": "Language. Linguistics. Literature",
    "9": "Geography. Biography. History",
}


def valid_code_or_null(code: Column) -> Column:
    """Return the code if it is in the taxonomy, otherwise null."""
    return F.when(code.isin(*UDC_CLASSES), code)


def build_taxonomy(spark: SparkSession) -> DataFrame:
    classes = F.map_from_arrays(
        F.lit(list(UDC_CLASSES)), F.lit(list(UDC_CLASSES.values()))
    )
    return spark.tvf.explode(classes).toDF("udc_code", "udc_name")


def count_books_per_class(catalog: DataFrame) -> DataFrame:
    """Count catalog books per subject class, including classes with no books."""
    counts = catalog.groupBy("udc_code").agg(F.count("*").alias("book_count"))
    return (
        build_taxonomy(catalog.sparkSession).join(counts, "udc_code", "left").fillna(0)
    )


def backlog(books: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the books that have an overview but no row in ``labels``."""
    with_overview = books.where(F.col("overview") != "")
    keyed_books = with_overview.select(
        surrogate_key("title").alias("book_id"), "title", "overview"
    )
    return skew_join(
        keyed_books, labels.select("book_id").distinct(), "book_id", "left_anti"
    )


def classify(
    books: DataFrame, terms: DataFrame, keys: Sequence[str] = ("book_id", "title")
) -> DataFrame:
    """Return the top class per key and its ``score``, the total weight of its terms in the title and overview.

    Ties are broken by the lowest code. Books that match no subject term are omitted.
    """
    subject_terms = terms.where((F.col("kind") == "subject") & (F.col("weight") > 0))
    weights = (
        subject_terms.where(F.col("maps_to").isin(*UDC_CLASSES))
        .select("term", "maps_to", "weight")
        .distinct()
    )
    tokens = books.select(
        *keys, F.explode(words(F.concat_ws(" ", "title", "overview"))).alias("term")
    )
    class_scores = [
        F.struct(
            F.sum(F.when(F.col("maps_to") == code, F.col("weight"))).alias("score"),
            F.lit(-int(code)).alias("tie_break"),
            F.lit(code).alias("udc_code"),
            F.lit(name).alias("udc_name"),
        )
        for code, name in UDC_CLASSES.items()
    ]
    top_classes = (
        skew_join(tokens, weights, "term")
        .groupBy(*keys)
        .agg(F.greatest(*class_scores).alias("winner"))
    )
    return top_classes.select(
        *keys, "winner.udc_code", "winner.udc_name", "winner.score"
    )


def classify_observations(
    observations: DataFrame, labels: DataFrame, terms: DataFrame
) -> DataFrame:
    """Assign one class to each unlabelled title, using its highest-scoring observed overview."""
    overviews = backlog(
        observations.select("title", "overview").dropna().distinct(), labels
    )
    scored = classify(
        overviews.withColumn("wording", F.md5("overview")),
        terms,
        ["book_id", "title", "wording"],
    )
    top_classes = scored.groupBy("book_id", "title").agg(
        F.max(F.struct("score", "udc_code", "udc_name")).alias("best")
    )
    return top_classes.select("book_id", "title", "best.udc_code", "best.udc_name")


def find_label_issues(labels: DataFrame, books: DataFrame) -> DataFrame:
    """Audit all labels of each book id and return one row per book id and issue found."""
    code = F.col("udc_code")
    expected_name = F.coalesce(
        *[F.when(code == valid_code, name) for valid_code, name in UDC_CLASSES.items()]
    )
    issue_flags = (
        labels.where(F.isnotnull("book_id"))
        .groupBy("book_id")
        .agg(
            F.count("*").alias("label_rows"),
            (F.min(code) != F.max(code)).alias("conflict"),
            F.bool_or(expected_name.isNull()).alias("unknown_code"),
            F.bool_or(
                expected_name.isNotNull() & ~expected_name.eqNullSafe(F.col("udc_name"))
            ).alias("other_name"),
        )
        .join(
            books.select(
                surrogate_key("title").alias("book_id"), F.lit(False).alias("orphan")
            ),
            "book_id",
            "left",
        )
        .fillna({"orphan": True})
    )
    issues = F.array(
        *[
            F.when(F.col(name), name)
            for name in ("orphan", "conflict", "unknown_code", "other_name")
        ]
    )
    return issue_flags.select(
        "book_id", F.explode(F.array_compact(issues)).alias("issue"), "label_rows"
    )
