"""Train/test split and metrics reporting shared by the supervised models."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.sources.folder import TableFolder

logger = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
METRICS_TABLE = "quality"
# Book IDs are hashes, so splitting on the first hex digit gives a deterministic holdout of about 3/16 of the books.
TEST_SPLIT_DIGITS = ("0", "1", "2")


def split() -> Column:
    return F.when(F.left("book_id", F.lit(1)).isin(*TEST_SPLIT_DIGITS), TEST).otherwise(
        TRAIN
    )


def filter_split(books: DataFrame, split_name: str) -> DataFrame:
    return books.where(F.col("split") == split_name)


def report_metrics(release: TableFolder, model: str, metrics: DataFrame) -> None:
    """Write the single-row metrics DataFrame to the model's release and log it."""
    logger.info(
        "Quality of %s on the test books: %s",
        model,
        release.write(METRICS_TABLE, metrics).first().asDict(),
    )
