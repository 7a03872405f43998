"""Star schema for the current books. Surrogate keys are hashes of natural keys, so no lookup joins are needed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.text import surrogate_key

PRIMARY_KEYS = {
    "dim_authors": "author_id",
    "dim_publishers": "publisher_id",
    "dim_keywords": "keyword_id",
    "udc_taxonomy": "udc_code",
    "fact_inventory": "book_id",
}
FOREIGN_KEYS = {
    "author_id": "fact_inventory",
    "publisher_id": "fact_inventory",
    "keyword_id": "bridge_book_keywords",
    "book_id": "bridge_book_keywords",
}


def _build_dimension(df: DataFrame, column: str) -> DataFrame:
    names = df.select(column).distinct()
    return names.select(
        surrogate_key(column).alias(f"{column}_id"),
        F.col(column).alias(f"{column}_name"),
    )


def _keyword_mentions(books: DataFrame) -> DataFrame:
    keyed_books = books.select(surrogate_key("title").alias("book_id"), "keywords")
    return keyed_books.select("book_id", F.explode("keywords").alias("keyword")).where(
        F.isnotnull("keyword")
    )


def dim_authors(books: DataFrame) -> DataFrame:
    return _build_dimension(books, "author")


def dim_publishers(books: DataFrame) -> DataFrame:
    return _build_dimension(books, "publisher")


def dim_keywords(books: DataFrame) -> DataFrame:
    return _build_dimension(_keyword_mentions(books), "keyword")


def bridge_book_keywords(books: DataFrame) -> DataFrame:
    """Return one row per book and keyword occurrence. Repeated keywords are not deduplicated."""
    return _keyword_mentions(books).select(
        "book_id", surrogate_key("keyword").alias("keyword_id")
    )


def fact_inventory(books: DataFrame) -> DataFrame:
    return books.select(
        surrogate_key("title").alias("book_id"),
        "title",
        surrogate_key("author").alias("author_id"),
        surrogate_key("publisher").alias("publisher_id"),
        *books.drop("title", "author", "publisher", "keywords", "extracted_at").columns,
    )


def find_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the ``key_name`` and ``key`` of each duplicate primary key and orphaned foreign key."""

    def select_keys(table: str, name: str, is_pk: int) -> DataFrame:
        return tables[table].select(
            F.lit(name).alias("key_name"),
            F.col(name).alias("key"),
            F.lit(is_pk).alias("rows"),
        )

    pk_dfs = [select_keys(table, name, 1) for table, name in PRIMARY_KEYS.items()]
    fk_dfs = [select_keys(table, name, 0) for name, table in FOREIGN_KEYS.items()]
    counts = (
        reduce(DataFrame.union, pk_dfs + fk_dfs)
        .groupBy("key_name", "key")
        .agg(F.sum("rows").alias("definitions"))
    )
    return counts.where(F.col("definitions") != 1)


def publisher_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Count books, authors and keywords per publisher. Distinct counts shuffle by author and keyword, limiting skew."""
    facts = tables["fact_inventory"]
    books = facts.groupBy("publisher_id").agg(
        F.count("*").alias("book_count"),
        F.count_distinct("author_id").alias("author_count"),
    )
    keywords = (
        tables["bridge_book_keywords"]
        .join(facts, "book_id")
        .groupBy("publisher_id")
        .agg(
            F.count("*").alias("keyword_links"),
            F.count_distinct("keyword_id").alias("keyword_count"),
        )
    )
    return (
        tables["dim_publishers"]
        .join(books, "publisher_id", "left")
        .join(keywords, "publisher_id", "left")
        .fillna(0)
    )
