"""Daily pipeline: harvest, extract, classify and analyze."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.jobs.analysis import analyze
from shelfsight.jobs.categorization import categorize
from shelfsight.jobs.extraction import ExtractionBatch, rule_extractor
from shelfsight.jobs.harvest import harvest
from shelfsight.jobs.models import ModelRun
from shelfsight.jobs.setup import INITIAL_BATCH
from shelfsight.market import Market, MaterializedMarket
from shelfsight.operators.frontier import pending_urls
from shelfsight.schemas import (
    FRONTIER,
    LISTING_PAGES,
    PRODUCT_PAGES,
    RULE_TERMS,
    SITES,
    WAREHOUSE_TABLES,
)
from shelfsight.sources.folder import TableFolder
from shelfsight.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STEPS = ("harvest", "claims", "observations", "outcomes", "labels", "report")


def run_daily(
    warehouse: Warehouse,
    inputs: TableFolder,
    run_at: datetime,
    *,
    reader: ModelRun | None = None,
    labeller: ModelRun | None = None,
    strategist: ModelRun | None = None,
    stop_after: str = STEPS[-1],
) -> Market:
    """Run the steps in order and return the updated market. Steps share state only through the warehouse.

    Extraction, classification and reporting are rule-based unless given a model (``reader``, ``labeller`` and
    ``strategist``, respectively). An error aborts the remaining steps. Runs are idempotent on ``run_at``: a rerun
    completes any unfinished work without writing duplicate rows, regardless of where the previous attempt stopped.
    """
    pages_df = inputs.read_spread(PRODUCT_PAGES)
    terms_df = inputs.read(RULE_TERMS)
    market = MaterializedMarket(warehouse)
    extractor = (
        reader.extractor(pages_df) if reader else rule_extractor(pages_df, terms_df)
    )
    extraction = ExtractionBatch.of_run(warehouse, run_at)
    steps = {
        "harvest": lambda: harvest(
            warehouse, inputs.read(SITES), inputs.read_spread(LISTING_PAGES), run_at
        ),
        "claims": lambda: extraction.claim(pending_urls(warehouse.read(FRONTIER))),
        "observations": lambda: extraction.store_observations(extractor),
        "outcomes": extraction.store_outcomes,
        "labels": lambda: (
            labeller.categorize(market)
            if labeller
            else categorize(warehouse, terms_df, run_at, market)
        ),
        "report": lambda: (
            strategist.analyze(market)
            if strategist
            else analyze(warehouse, terms_df, run_at, market)
        ),
    }
    for name in STEPS[: STEPS.index(stop_after) + 1]:
        logger.info("Daily run of %s: %s", run_at, name)
        steps[name]()
    return market


def summarize_table_growth(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count at initial load and the number of rows that jobs have appended since."""

    def summarize_table(table_name: str) -> DataFrame:
        table = warehouse.log(table_name)
        initial_count = table.read_batch(INITIAL_BATCH).agg(F.count("*")).scalar()
        counts_df = (
            table.read()
            .agg(F.count("*").alias("rows"))
            .withColumn("rows_before", initial_count)
        )
        rows_added = (F.col("rows") - F.col("rows_before")).alias("rows_added")
        return counts_df.select(
            F.lit(table_name).alias("table_name"), "rows_before", rows_added
        )

    return reduce(DataFrame.union, map(summarize_table, WAREHOUSE_TABLES))
