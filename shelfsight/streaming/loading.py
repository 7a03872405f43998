"""Bulk loading of observations from newline-delimited JSON files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.json_values import with_json_object
from shelfsight.schemas import OBSERVATIONS, SCHEMAS, STRING, table_schema
from shelfsight.sources.warehouse import Warehouse
from shelfsight.streaming.feed import Feed, batch_name, computed_once

CORRUPT_RECORDS = "damaged_lines"
CORRUPT_RECORD_SCHEMA = table_schema(file=STRING, line=STRING)


def load_observations(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Append the records from all files not yet loaded, and return the warehouse's appended observations.

    A line that is not exactly one JSON object matching the table schema is quarantined with its file path and raw
    text. Timestamps are ISO 8601 and default to UTC if they have no time zone.
    """
    lines = feed.read(warehouse.spark, table_schema(line=STRING), "text").withColumn(
        "file", F.col("_metadata.file_path")
    )
    options = {"timeZone": "UTC", "allowNonNumericNumbers": "true"}
    parsed = with_json_object(lines, "record", "line", SCHEMAS[OBSERVATIONS], **options)
    classified = parsed.select(
        "record", F.when(F.isnull("record"), F.struct("file", "line")).alias("damaged")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        name = batch_name("files", batch_id)
        corrupt_records = batch_df.where(F.isnotnull("damaged")).select("damaged.*")
        warehouse.log(CORRUPT_RECORDS, CORRUPT_RECORD_SCHEMA).append(
            corrupt_records, name
        )
        warehouse.log(OBSERVATIONS).append(
            batch_df.where(F.isnotnull("record")).select("record.*"), name
        )

    feed.run(warehouse, "files", classified, computed_once(process_batch))
    return warehouse.log(OBSERVATIONS).read()
