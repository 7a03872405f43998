"""Views shared by reports and jobs, backed by a folder of tables or a warehouse."""

from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from shelfsight.operators import books, catalog, gaps, ledger, prices, subjects
from shelfsight.schemas import (
    CATEGORIES,
    HOLDINGS,
    LEDGER,
    OBSERVATION_COLUMNS,
    OBSERVATIONS,
)
from shelfsight.sources.folder import TableFolder
from shelfsight.sources.shared import materialize_as_parquet


class TableReader(Protocol):
    def read(self, name: str) -> DataFrame: ...


class Market:
    """Lazy views of the book market and the library's inventory.

    Request only the columns you need. Ties between observations are broken column by column, so Spark cannot prune
    columns automatically, and omitting the wide ones avoids most of the scan and shuffle cost.
    """

    def __init__(self, reader: TableReader):
        self.read = reader.read

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> "Market":
        return cls(TableFolder(spark, data_dir))

    def books(self, *columns: str) -> DataFrame:
        return books.clean_books(
            self.read(OBSERVATIONS), columns or OBSERVATION_COLUMNS
        )

    def catalog(self, *columns: str) -> DataFrame:
        columns = columns or catalog.CATALOG_COLUMNS
        return catalog.master_catalog(
            self.books(*catalog.required_book_columns(columns)),
            self.read(CATEGORIES),
            columns,
        )

    def backlog(self) -> DataFrame:
        return subjects.backlog(self.books("title", "overview"), self.read(CATEGORIES))

    def owned(self) -> DataFrame:
        return ledger.owned_titles(self.read(LEDGER))

    def in_library(self) -> DataFrame:
        """Return the titles that are in the inventory or currently owned."""
        return self.read(HOLDINGS).select("title").union(self.owned().select("title"))

    def discount_alerts(self) -> DataFrame:
        return prices.discount_alerts(self.catalog(*prices.ALERT_COLUMNS))

    def category_gaps(self) -> DataFrame:
        return gaps.category_gaps(
            self.catalog("book_id", "category"), self.read(HOLDINGS)
        )

    def top_category_gaps(self) -> DataFrame:
        return gaps.top_category_gaps(self.category_gaps())

    def book_gaps(self, parse_dates: bool = False) -> DataFrame:
        return gaps.book_gaps(
            self.catalog(*gaps.BOOK_GAP_COLUMNS),
            self.read(HOLDINGS),
            parse_dates=parse_dates,
        )

    def open_gaps(self) -> DataFrame:
        return gaps.open_gaps(self.book_gaps(), self.owned())


class MaterializedMarket(Market):
    """A market that materializes the current books and the catalog on first use, for reuse across steps.

    Neither is refreshed, so append all observations before using this class, and all labels before using the catalog
    or any view derived from it.
    """

    @cached_property
    def _current_books(self) -> DataFrame:
        return materialize_as_parquet(super().books())

    @cached_property
    def _current_catalog(self) -> DataFrame:
        return materialize_as_parquet(super().catalog())

    def books(self, *columns: str) -> DataFrame:
        return self._current_books.select(*(columns or OBSERVATION_COLUMNS))

    def catalog(self, *columns: str) -> DataFrame:
        if not set(columns) <= set(catalog.CATALOG_COLUMNS):
            return super().catalog(*columns)
        return self._current_catalog.select(*(columns or catalog.CATALOG_COLUMNS))
