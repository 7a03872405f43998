"""Incremental secret scanning over every version of every file, using only DataFrame functions.

Each distinct text is a blob identified by its SHA-256. A ledger records which rule versions have been applied to each
blob and what they found, so a run processes only the missing (blob, rule) pairs: new blobs with all rules, and existing
blobs with new or changed rules. The ledger stores offsets, never the secrets themselves.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsight.llm.corpus import text_or_empty
from shelfsight.llm.staging import staging
from shelfsight.operators.joins import skew_join
from shelfsight.sources.files import Location
from shelfsight.sources.folder import empty_table
from shelfsight.sources.shared import materialize_as_parquet

FINDINGS_TYPE = "array<struct<start: bigint, end: bigint, rule: string>>"
LEDGER_SCHEMA = f"blob_id binary, rules array<string>, findings {FINDINGS_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost non-overlapping matches are reported as findings if they also match ``confirm``.

    The pattern must not match the empty string. Increment ``version`` on every change so that all blobs are rescanned.
    """

    kind: str
    version: int
    pattern: str
    confirm: str = ""

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    SecretRule(
        "assign",
        1,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        confirm=r"""^[^:=]++[:=]\x20*+["']?+.{12}""",
    ),
    SecretRule("access", 1, "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", 1, "[0-9a-f]{16,}"),
)
# Published formats for private keys, JSON Web Tokens, prefixed service tokens and passwords embedded in URLs.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", 1, "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule(
        "web_token", 1, r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"
    ),
    SecretRule(
        "service_token", 1, r"(gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_)[\w-]{20,}+"
    ),
    SecretRule("url_password", 1, r"://[^\s:/@]++:[^\s/@]++@"),
)


def _blob_id() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob_id")


def _match_offset_deltas(rule: SecretRule) -> Column:
    """Return each match's length and its gap from the previous match. Their running sum gives the match offsets."""
    matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0)

    def build_delta(gap: Column, match: Column) -> Column:
        is_valid = match.rlike(rule.confirm)
        return F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("width"),
            is_valid.alias("valid"),
        )

    should_scan = F.array_contains("rules", rule.name) & F.col("text").rlike(
        rule.pattern
    )
    deltas = F.when(
        should_scan, F.zip_with(F.split("text", rule.pattern), matches, build_delta)
    )
    return F.struct(F.lit(rule.name).alias("rule"), deltas.alias("steps"))


def _build_ledger_entries(scanned: DataFrame) -> DataFrame:
    hits = scanned.select("blob_id", F.inline("hits"))
    deltas = hits.select("blob_id", "rule", F.posexplode("steps").alias("nth", "step"))
    window = (
        Window.partitionBy("blob_id", "rule")
        .orderBy("nth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = deltas.repartition("blob_id").withColumn(
        "end", F.sum(F.col("step.gap") + F.col("step.width")).over(window)
    )
    finding = F.struct(
        (F.col("end") - F.col("step.width")).alias("start"), "end", "rule"
    )
    findings_by_blob = (
        with_offsets.where("step.valid")
        .groupBy("blob_id")
        .agg(F.collect_list(finding).alias("findings"))
    )
    return scanned.select("blob_id", "rules").join(findings_by_blob, "blob_id", "left")


class BlobLedger:
    """An append-only Parquet directory of completed scans. Only one job may write to it at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def entries(self) -> DataFrame:
        """Return one row per blob and run, with the ``rules`` applied and their ``findings`` (null if none)."""
        run_paths = [(self.folder / name).path for name in self.folder.children()]
        if not run_paths:
            return empty_table(self.spark, StructType.fromDDL(LEDGER_SCHEMA))
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*run_paths)

    def unseen(self, blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the ``blobs`` not yet scanned with every rule, listing the pending rule names in ``rules``."""
        applied_rules = (
            self.entries()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        rule_names = F.lit([rule.name for rule in rules])
        pending_rules = F.coalesce(F.array_except(rule_names, "seen"), rule_names)
        return (
            blobs.join(applied_rules, "blob_id", "left")
            .withColumn("rules", pending_rules)
            .where(F.size("rules") > 0)
            .drop("seen")
        )

    def record(self, entries: DataFrame) -> None:
        """Commit a run's entries with a single rename, so no blob is marked as scanned without its findings."""
        with self.folder.draft() as temp_dir:
            entries.write.parquet(temp_dir.path)
            temp_dir.rename_to(self.folder / f"run-{len(self.folder.children()):08d}")


def scan_versions(
    versions: DataFrame,
    key_cols: Sequence[str],
    ledger: BlobLedger,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Update the ledger and return the findings for every row of ``versions``.

    Each input row has a ``text`` and the ``key_cols`` that identify it, such as a path and a commit. The result has one
    row per input row, with the keys in the ``version`` struct, the ``blob_id`` and the ``findings``. A finding holds
    the ``kind``, ``start`` and ``end`` of a full match, in code points with an exclusive end. Findings are sorted by
    start offset and then by rule order.

    A null text is treated as the empty blob and has no findings; long texts are not truncated. Null and duplicate keys
    pass through, and identical texts are scanned once. Other columns are ignored, and empty input returns no rows.
    """
    version = F.struct(*key_cols).alias("version")
    version_hash = F.xxhash64(version).alias("holder")
    with staging(versions.sparkSession) as materialize:
        version_blobs = materialize_as_parquet(
            versions.select(version, version_hash, _blob_id())
        )
        pending_blobs = materialize(
            ledger.unseen(
                version_blobs.groupBy("blob_id").agg(F.min("holder").alias("holder")),
                rules,
            )
        )
        if not pending_blobs.isEmpty():
            # Join on one representative version per blob, so copies of a common blob are spread by key and dropped.
            contents = versions.select(_blob_id(), version_hash, text_or_empty()).join(
                pending_blobs, ["blob_id", "holder"]
            )
            hits = contents.select(
                "blob_id",
                "rules",
                F.array(*map(_match_offset_deltas, rules)).alias("hits"),
            )
            ledger.record(
                _build_ledger_entries(materialize(hits.dropDuplicates(["blob_id"])))
            )

    rule_names = F.lit([rule.name for rule in rules])
    rule_kinds = F.lit([rule.kind for rule in rules])
    recorded_findings = ledger.entries().select("blob_id", F.inline("findings"))
    current_findings = recorded_findings.withColumn(
        "place", F.array_position(rule_names, F.col("rule")).cast("int")
    ).where("place > 0")
    finding = F.struct(
        "start", "place", "end", F.element_at(rule_kinds, F.col("place")).alias("kind")
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_set(finding)), lambda item: item.dropFields("place")
    )
    findings_by_blob = current_findings.groupBy("blob_id").agg(
        sorted_findings.alias("findings")
    )
    findings = F.coalesce(
        "findings", F.array().cast(findings_by_blob.schema["findings"].dataType)
    ).alias("findings")
    return skew_join(version_blobs, findings_by_blob, "blob_id", "left").select(
        "version", "blob_id", findings
    )
