"""Cluster books missing from the library's holdings into themes that are finer-grained than the subject classes."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.market import Market
from shelfsight.operators.gaps import exclude_titles
from shelfsight.operators.ranking import top_n_per_group
from shelfsight.operators.subjects import valid_code_or_null
from shelfsight.operators.terms import Lexicon
from shelfsight.schemas import HOLDINGS
from shelfsight.sources.shared import materialize
from shelfsight.sources.warehouse import Warehouse

THEME_MODEL = "theme_model"
THEMES = "themes"
THEME_COUNT = 27
# Feature hashing keeps the model size fixed regardless of vocabulary size, without dropping rare words.
NUM_HASH_FEATURES = 1 << 15
TOP_WORDS_PER_THEME = 10
BOOKS_PER_PARTITION, MIN_PARTITIONS = 200_000, 8
SEED = 7


def _build_tfidf_vectors(books: DataFrame, num_books: int) -> DataFrame:
    """Add L2-normalized TF-IDF ``features``, partitioned and sorted by title as k-means seeding depends on row order.

    Features that occur in only one book get zero weight, since they cannot contribute to similarity between books.
    """
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=NUM_HASH_FEATURES),
        IDF(inputCol="counts", outputCol="weighed", minDocFreq=2),
        Normalizer(inputCol="weighed", outputCol="features"),
    ]
    vectors = (
        Pipeline(stages=stages)
        .fit(books)
        .transform(books)
        .select(*books.columns, "features")
    )
    num_partitions = max(MIN_PARTITIONS, num_books // BOOKS_PER_PARTITION)
    return materialize(
        vectors.repartition(num_partitions, "title").sortWithinPartitions("title")
    )


def _summarize_themes(clustered: DataFrame, num_books: int) -> DataFrame:
    """Return each theme's book count and top words, ranked by document frequency within the theme times IDF."""
    doc_freqs = (
        clustered.withColumn("word", F.explode(F.array_distinct("words")))
        .groupBy("theme", "word")
        .count()
    )
    idf = F.ln((num_books + 1) / F.sum("count").over(Window.partitionBy("word")))
    scored = doc_freqs.withColumn("score", F.col("count") * idf)
    ranked = top_n_per_group(
        scored, "theme", [F.desc("score"), "word"], TOP_WORDS_PER_THEME
    )
    top_words = ranked.groupBy("theme").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("top")
    )
    summary = (
        clustered.groupBy("theme")
        .agg(F.count("*").alias("book_count"))
        .join(top_words, "theme", "left")
    )
    return summary.select(
        "theme", "book_count", F.coalesce("top", F.array()).alias("typical_words")
    )


def train_gap_themes(warehouse: Warehouse, terms: DataFrame) -> DataFrame:
    """Cluster the text of books that have an overview and are not in the holdings, and return each book's ``theme``.

    Publishes each theme's size and top words. The stored label is returned only for evaluating the clusters.
    """
    catalog = Market(warehouse).catalog("title", "overview", "keywords", "udc_code")
    books = materialize(
        exclude_titles(
            catalog.where(F.col("overview") != ""), warehouse.read(HOLDINGS)
        ).select(
            "title",
            valid_code_or_null(F.col("udc_code")).alias("label_code"),
            Lexicon(terms)
            .content_words(F.concat_ws(" ", "title", "overview", "keywords"))
            .alias("words"),
        )
    )
    clustered = books.withColumn("theme", F.lit(0))
    if num_books := books.count():
        vectors = _build_tfidf_vectors(books, num_books)
        kmeans = KMeans(k=THEME_COUNT, seed=SEED, predictionCol="theme")
        # MLlib fails to iterate if initialization finds fewer than k distinct centers; in that case use them as is.
        initial_model = kmeans.fit(vectors, {kmeans.maxIter: 0})
        clustered = (
            kmeans.fit(vectors)
            if len(initial_model.clusterCenters()) == THEME_COUNT
            else initial_model
        ).transform(vectors)
    clustered = materialize(clustered.drop("features"))
    with warehouse.releases(THEME_MODEL).publish() as release:
        release.write(THEMES, _summarize_themes(clustered, num_books))
    return clustered.drop("words")
