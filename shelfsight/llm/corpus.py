"""Corpus table readers and helpers shared by all operators: tokenization, row keys and bounded sampling."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.sources.folder import TableFolder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Oversample by this factor before applying the limit, so that random variation rarely leaves the sample too small.
OVERSAMPLING_FACTOR = 1.25


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(TableFolder(spark, data_dir).location(name).path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read_spread(
        "documents", read_table(spark, data_dir, "documents").schema
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Return a non-null ``document`` key that distinguishes different texts with the same id. Null ids sort last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        doc_id(),
        F.xxhash64("text").alias("digest"),
    ).alias("document")


def fingerprint(row: Column) -> Column:
    return F.xxhash64(row.cast("string"))


def deduplicate_by_key(
    docs: DataFrame, *keys: Column, rank: Callable[[Column], Column] = fingerprint
) -> DataFrame:
    """Keep the row with the lowest ``rank`` per key, nested in a ``row`` struct to avoid column name collisions.

    Duplicates are dropped before the shuffle, and a subsequent join on the same keys needs no additional shuffle.
    """
    keyed_rows = docs.select(*keys, F.struct("*").alias("row"))
    return keyed_rows.groupBy(*keyed_rows.columns[:-1]).agg(
        F.min_by("row", rank(F.col("row"))).alias("row")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, limit: int, key: str) -> DataFrame:
    """Sample up to ``limit`` rows with distinct keys, ordered by key hash. Only about that many rows are shuffled."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(key), 1) / 2.0**63
    oversampled = df.where(
        hash_fraction <= OVERSAMPLING_FACTOR * limit / max(df.count(), 1)
    )
    return oversampled.dropDuplicates([key]).orderBy(hash_fraction).limit(limit)
