"""Turn raw documents into packed training sequences: quality filtering, line dedup, near dedup, mixing and packing.

Each stage consumes the full output of the previous one. Outputs are written as Parquet to the cluster's shared
storage, so losing an executor does not trigger recomputation of earlier stages.

Every stage processes untruncated text and returns empty output for empty input. Extra columns pass through until
packing. Rows with no words are dropped by the first two stages, kept by near dedup, excluded from the mix, and packed
as a single EOS token. A null id or source is treated as a regular value and sorts last. Duplicate rows are retained
until near dedup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm import lines, mixing, near_duplicates, quality, queries
from shelfsight.llm.corpus import WORD_PATTERN, read_documents
from shelfsight.sources.folder import TableFolder
from shelfsight.sources.shared import new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including those with null or empty text."""
    return quality.filter_quality_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, drop documents left with no words and recompute ``n_chars``."""
    deduped_df = lines.drop_repeated_lines(docs)
    return deduped_df.where(F.col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of documents with at least 80% similarity on five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, and assign their training order."""
    return mixing.mix_documents(docs, mixing.build_round_robin_schedule(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences, once for each occurrence of their document in the mix."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("curriculum_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    stage_outputs = TableFolder(spark, new_scratch_path(spark, "corpus-pipeline"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_outputs.write(name, stage(spark, docs, sf_dir))
    return docs
