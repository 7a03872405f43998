"""Test that table writes are atomic, idempotent and never lose existing data."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfsight.schemas import (
    FRONTIER,
    INSIGHTS,
    LEDGER,
    OBSERVATIONS,
    LONG,
    table_schema,
)
from shelfsight.session import run_concurrently
from shelfsight.sources.folder import TableFolder
from shelfsight.sources.shared import get_shared_dir
from tests.support import table, values


def test_named_batch_append_is_idempotent(spark, blank_warehouse):
    ledger = blank_warehouse.log(LEDGER)
    ledger.append(table(spark, LEDGER, {"title": "a"}), "first")
    snapshot_df = ledger.read()
    assert values(
        ledger.append(table(spark, LEDGER, {"title": "b"}), "first"), "title"
    ) == ["a"]
    ledger.append(table(spark, LEDGER, {"title": "c"}))
    assert sorted(values(ledger.read(), "title")) == ["a", "c"]
    assert values(snapshot_df, "title") == ["a"]


def test_empty_and_failed_appends_commit_no_batches(spark, blank_warehouse):
    frontier = blank_warehouse.log(FRONTIER)
    frontier.append(table(spark, FRONTIER))
    with pytest.raises(Exception, match="url must not be null"):
        frontier.append(
            table(spark, FRONTIER, {"url": "a"}, {"url": "b"}, {"url": None})
        )
    assert frontier.batches() == []
    assert frontier.read().isEmpty()


@pytest.mark.parametrize("kept", [[], [0], [3], [2, 3]])
def test_append_runs_one_job_regardless_of_empty_partitions(
    spark, blank_warehouse, kept
):
    log = blank_warehouse.log("nulls", table_schema(value=LONG))
    sc = spark.sparkContext
    job_group = f"append {kept}"
    df = (
        spark.range(4, numPartitions=4)
        .where(F.col("id").isin(kept))
        .withColumn("value", F.lit(None))
    )

    def append_batch():
        sc.setJobGroup(job_group, job_group)
        return log.append(df, "only")

    [stored_df] = run_concurrently(spark, [append_batch])
    assert values(stored_df, "value") == [None] * len(kept)
    assert log.has("only") == bool(kept)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 1


def test_uncommitted_write_is_not_visible_to_readers(spark, blank_warehouse):
    ledger = blank_warehouse.log(LEDGER)
    with ledger.location.draft() as staging_dir:
        table(spark, LEDGER, {"title": "a"}).write.parquet(staging_dir.path)
        assert ledger.read().isEmpty()


def test_keyed_table_merge_matches_dict_across_full_snapshots(spark, blank_warehouse):
    keyed_table = blank_warehouse.keyed(
        "keyed", table_schema(key=LONG, value=LONG), ["key"]
    )
    expected = {}
    keyed_table.FULL_EVERY = 3
    for version in range(8):
        changes = [
            (version % 5, -version, False),
            (100 + version, None, False),
            ((version + 2) % 5, None, True),
        ]
        changes_df = spark.createDataFrame(
            changes, "key bigint, value bigint, removed boolean"
        )
        keyed_table.merge(changes_df, 2 * version)
        keyed_table.merge(changes_df.withColumn("value", F.lit(999)), 2 * version)
        expected |= {key: value for key, value, _ in changes}
        del expected[changes[2][0]]
        assert sorted(values(keyed_table.read(), "key", "value")) == sorted(
            expected.items()
        )
    assert [int(name[:10]) for name in keyed_table.location.children()] == [
        6,
        8,
        10,
        12,
        14,
    ]
    with pytest.raises(ValueError, match="older"):
        keyed_table.merge(changes_df, 1)


def test_versions_from_previous_runs_are_retained(spark, blank_warehouse):
    for version in range(4):
        keyed_table = blank_warehouse.keyed("keyed", table_schema(id=LONG), ["id"])
        keyed_table.FULL_EVERY = 1
        keyed_table.merge(spark.range(1), version)
    assert len(keyed_table.location.children()) == 4


def test_failed_publish_preserves_current_release(spark, blank_warehouse):
    releases = blank_warehouse.releases("numbers")
    for row_count in (1, 2):
        with releases.publish() as release:
            release.write("numbers", spark.range(row_count))
    with pytest.raises(InterruptedError), releases.publish() as release:
        release.write("numbers", spark.range(3))
        raise InterruptedError
    assert releases.current().read("numbers").count() == 2


def test_only_ledger_and_insights_tables_are_optional(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    assert folder.read(LEDGER).isEmpty()
    assert folder.read(INSIGHTS).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        folder.read(OBSERVATIONS)


def test_shared_dir_uses_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=fake_sc, conf={}))
