"""Queries that call a language model, or validate and ingest its replies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.jobs import dry_run_models, prompts
from shelfsight.jobs.models import ModelRun
from shelfsight.jobs.replies import ingest_extractions, ingest_insights, ingest_labels
from shelfsight.market import Market
from shelfsight.operators import insights, replies
from shelfsight.operators.extraction import with_status
from shelfsight.operators.inference import Model
from shelfsight.plans.trial import RUN_AT, create_sandbox
from shelfsight.schemas import BOOK_FIELDS, LEDGER, MODEL_REPLIES, PRODUCT_PAGES
from shelfsight.sources.folder import TableFolder


def _read_replies(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    return replies.filter_by_task(
        TableFolder(spark, data_dir).read_spread(MODEL_REPLIES), task
    )


def validate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extraction reply's rejection reason, if any, and the fields that have the wrong type."""
    validated = replies.validate_extractions(
        _read_replies(spark, data_dir, replies.EXTRACT_TASK)
    )
    return validated.select("reply_id", "reason", "bad_fields")


def metric_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand metrics that differ between a core reply and its sidecar metrics reply."""
    return replies.metric_discrepancies(
        _read_replies(spark, data_dir, replies.EXTRACT_TASK)
    )


def sidecar_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the sidecar supplies a metric missing from the core reply, to assess the extra model call."""
    return replies.sidecar_yield(_read_replies(spark, data_dir, replies.EXTRACT_TASK))


def ingest_extraction_replies(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Ingest observations and URL outcomes from the extraction replies, and return each reply's result."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return ingest_extractions(warehouse, inputs.read_spread(MODEL_REPLIES), run_at)


def categorize_from_replies(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Label the backlog from the valid label replies, and return the new labels."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return ingest_labels(warehouse, inputs.read(MODEL_REPLIES), run_at)


def ingest_insight_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid strategy replies as reports, and return each reply's result."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return ingest_insights(warehouse, inputs.read(MODEL_REPLIES))


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each recommended title exists and whether the library purchased it within 30 days."""
    market = Market.of_folder(spark, data_dir)
    reports = replies.validate_insights(
        _read_replies(spark, data_dir, replies.INSIGHT_TASK)
    )
    return insights.recommendation_uptake(
        reports, market.books("title"), market.read(LEDGER)
    )


def model_enrich(
    spark: SparkSession,
    data_dir: str,
    model: Model = dry_run_models.label_by_length,
    template: str = prompts.BOOK,
) -> DataFrame:
    """Prompt a model for each unlabelled book, then store and return the raw replies. Defaults to a dry-run model."""
    _, warehouse = create_sandbox(spark, data_dir)
    raw_replies = ModelRun(warehouse, model, RUN_AT).ask_about(
        Market(warehouse).backlog(), template
    )
    return raw_replies.withColumn("failed", F.isnotnull("error")).drop("error")


def model_extract_books(
    spark: SparkSession, data_dir: str, model: Model = dry_run_models.skim_page
) -> DataFrame:
    """Extract and validate a book record from each stored product page with a model. Defaults to a dry-run model."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    records = ModelRun(warehouse, model, RUN_AT).read_books(
        inputs.read_spread(PRODUCT_PAGES)
    )
    return with_status(records).select(
        "fetch_id", "url", "status", "reason", *BOOK_FIELDS
    )


def model_strategy_report(
    spark: SparkSession, data_dir: str, model: Model = dry_run_models.follow_ranking
) -> DataFrame:
    """Generate and return the purchasing report from the gap summaries with a model. Defaults to a dry-run model."""
    _, warehouse = create_sandbox(spark, data_dir)
    return ModelRun(warehouse, model, RUN_AT).analyze()
