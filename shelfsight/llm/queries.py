"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm import (
    lines,
    mixing,
    near_duplicates,
    packing,
    pii,
    quality,
    search,
    secret_scan,
    substrings,
    toxicity,
)
from shelfsight.llm.corpus import doc_id, read_documents, read_table
from shelfsight.llm.pii_rules import KINDS
from shelfsight.sources.shared import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _build_span_report_columns(
    kinds: list[str], base_spans: Column, all_spans: Column
) -> list[Column]:
    """Build columns with per-kind counts and a SHA-256 digest of ``base_spans``, plus ``all_spans`` as a string."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(all_spans).alias("spans"),
    ]


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words in 50-word passages duplicated from earlier documents, and a digest of the rest."""
    deduplicated = substrings.remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        "removed",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in each document. Starts from an empty ledger, so every distinct text is scanned."""
    ledger = secret_scan.BlobLedger(spark, new_scratch_path(spark, "blob-ledger"))
    scanned = secret_scan.scan_versions(
        read_documents(spark, data_dir), ["doc_id"], ledger
    )
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    findings = F.col("findings")
    base_findings = F.filter(findings, lambda finding: finding["kind"].isin(kinds))
    return scanned.select(
        "version.doc_id", *_build_span_report_columns(kinds, base_findings, findings)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain that first predicts spam (labelled as low quality)."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select(
        doc_id(), (F.col("quality") == 0).alias("spam"), "toxic"
    )
    scores = toxicity.score_toxicity(
        docs, toxicity.train_chain(docs, labels, ["spam", "toxic"])
    )
    return scores.select("doc_id", "toxic", "toxic_score", "spam_score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the email addresses, IP addresses, card numbers and phone numbers in each document."""
    docs = read_documents(spark, data_dir)
    detections = pii.find_personal_data(
        docs, pii.train_span_model(pii.label_by_rules(docs))
    )

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            F.array_position(F.lit(list(KINDS)), span["kind"]), span.alias("span")
        )

    all_spans = F.sort_array(
        F.transform(F.concat("rule_spans", "model_spans"), with_sort_key)
    )["span"]
    return detections.select(
        "doc_id",
        *_build_span_report_columns(list(KINDS), F.col("rule_spans"), all_spans),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles, and flag the one to keep per group."""
    return near_duplicates.find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length and repetition metrics, and whether it passes the quality filters."""
    return quality.build_quality_report(read_documents(spark, data_dir))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and training steps in a mix with source weights 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    curriculum = mixing.build_curriculum(docs, mixing.build_round_robin_schedule(docs))
    samples = curriculum.stream.select(
        "entry", "position", "step", mixing.word_count("row.text").alias("words")
    )
    samples_by_entry = curriculum.entries.join(samples, "entry", "left").groupBy(
        *curriculum.entries.columns
    )
    return samples_by_entry.agg(
        F.zeroifnull(F.sum("words")).alias("taken"),
        F.sort_array(F.collect_list("position")).alias("positions"),
        F.sort_array(F.collect_list("step")).alias("steps"),
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "positions",
        "steps",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines in each document that are exact or near duplicates of an earlier line in the corpus."""
    return lines.deduplicate_lines(read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every fiftieth embedding."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"))
    return search.find_top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token IDs."""
    pieces = packing.tokenize_into_pieces(docs, get_tokenizer_path())
    with_checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.place_pieces(with_checksums)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences with little padding and return the layout."""
    return packed_pieces(read_documents(spark, data_dir))
