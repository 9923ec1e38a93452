from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starmart.storage.files import Location, MissingDataError
from starmart.storage.lake import Lake
from starmart.storage.partitioned import PartitionedTable
from starmart.storage.scratch import CheckpointChain, materialize, get_checkpoint_dir
from starmart.storage.state import Watermarks
from starmart.storage.versioned import MergedTable, VersionedTable
from starmart.storage.warehouse import FactTable
from tests.builders import (
    row_multiset,
    fail_on_read,
    reopen_with_fresh_catalog,
    jan,
    values,
)

DAY_1, DAY_2, DAY_3 = (date(2024, 1, day) for day in (1, 2, 3))
INJECTED_FAILURE_MESSAGE = "stopped for the test"


def test_materialize_writes_to_session_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )
    assert values(df, "id") == [0, 1, 2]


def test_checkpoint_chain_keeps_only_latest_checkpoint(spark):
    chain = CheckpointChain()
    first_df = chain.advance(spark.range(3))
    files = [Location(spark, file) for file in first_df.inputFiles()]
    assert values(chain.advance(first_df.filter("id > 0")), "id") == [1, 2]
    assert files and not any(file.exists() for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


class TestLake:
    def test_reads_latest_snapshot_and_history(self, spark, folder):
        lake = Lake(folder)
        lake.write_snapshot(
            "items", spark.range(3).withColumn("brand", F.lit("x")), DAY_2
        )
        lake.write_snapshot("items", spark.range(2), DAY_1)
        assert lake.latest("items").count() == 3
        assert all("2024-01-02" in file for file in lake.latest("items").inputFiles())
        assert lake.latest("items", as_of=DAY_1).columns == ["id"]
        assert row_multiset(lake.history("items").drop("id")) == {
            (None, DAY_1): 2,
            ("x", DAY_2): 3,
        }

    def test_same_day_write_overwrites_only_that_snapshot_even_if_empty(
        self, spark, folder
    ):
        lake = Lake(folder)
        for day, row_count in [
            (DAY_1, 2),
            (DAY_2, 3),
            (DAY_2, 4),
            (DAY_3, 5),
            (DAY_3, 0),
        ]:
            lake.write_snapshot("items", spark.range(row_count), day)
        assert [lake.snapshot("items", day).count() for day in lake.dates("items")] == [
            2,
            4,
            0,
        ]

    def test_uncommitted_snapshots_are_ignored(self, spark, folder):
        lake = Lake(folder)
        lake.write_snapshot("items", spark.range(2), DAY_1)
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            lake.write_snapshot("items", fail_on_read(spark.range(3)), DAY_2)
        uncommitted_df = spark.range(3).withColumn("snapshot_date", F.lit(DAY_3))
        uncommitted_df.write.mode("append").partitionBy("snapshot_date").parquet(
            (folder / "items").path
        )
        assert lake.dates("items") == [DAY_1]
        assert lake.history("items").count() == lake.latest("items").count() == 2

    def test_failed_overwrite_preserves_existing_rows(self, spark, folder):
        lake = Lake(folder)
        lake.write_snapshot("items", spark.range(1), DAY_1)
        lake.write_snapshot("items", spark.range(2), DAY_2)
        lake.write_batch("facts", spark.range(2), "only")
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            lake.write_snapshot("items", fail_on_read(spark.range(3)), DAY_2)
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            lake.write_batch("facts", fail_on_read(spark.range(3)), "only")
        assert (
            values(lake.latest("items"), "id")
            == values(lake.batches("facts"), "id")
            == [0, 1]
        )
        assert lake.history("items").count() == 3

    def test_reads_snapshot_written_as_plain_parquet(self, spark, folder):
        spark.range(2).write.parquet((folder / "items" / f"snapshot_date={DAY_1}").path)
        Lake(folder).write_snapshot("items", spark.range(1), DAY_2)
        assert row_multiset(Lake(folder).history("items")) == row_multiset(
            [(0, DAY_1), (1, DAY_1), (0, DAY_2)]
        )

    def test_latest_raises_when_no_snapshot_exists(self, folder):
        with pytest.raises(MissingDataError):
            Lake(folder).latest("items")


class TestSchema:
    def test_view_reflects_replaced_table(self, spark, workspace):
        schema = workspace.warehouse.models
        schema.replace("items", spark.range(5))
        schema.create_view("low", ["id"], schema.relation("items"), "id < 2")
        schema.replace("items", spark.range(1, 4))
        assert values(schema.table("low"), "id") == [1]
        assert (schema.table_names(), schema.view_names()) == (["items"], ["low"])

    def test_failed_replace_preserves_existing_rows(self, spark, workspace):
        schema = workspace.warehouse.models
        for df in (spark.range(5).toDF("other"), spark.range(2)):
            schema.replace("items", df)
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            schema.replace("items", fail_on_read(spark.range(3)))
        assert values(spark.table(schema.qualified("items")), "id") == [0, 1]
        assert values(
            reopen_with_fresh_catalog(workspace.warehouse).models.table("items"), "id"
        ) == [0, 1]

    def test_linked_and_copied_tables_replace_each_other(self, spark, workspace):
        lake = workspace.lake
        staging = workspace.warehouse.staging
        reopened = reopen_with_fresh_catalog(workspace.warehouse).staging
        lake.write_snapshot("items", spark.range(1), DAY_1)
        staging.replace("items", spark.range(2))
        linked_df = staging.link("items", lake.latest_folder("items"))
        assert linked_df.inputFiles() == lake.latest("items").inputFiles()
        assert reopened.table("items").count() == 1
        staging.replace("items", spark.range(3))
        assert (reopened.table("items").count(), lake.latest("items").count()) == (3, 1)

    def test_fresh_catalog_discovers_existing_tables(self, spark, workspace):
        workspace.warehouse.main.replace("items", spark.range(2))
        FactTable(workspace.warehouse.main, "facts", "id").load(spark.range(3))
        reopened = reopen_with_fresh_catalog(workspace.warehouse).main
        assert {
            name: reopened.table(name).count() for name in reopened.table_names()
        } == {
            "facts": 3,
            "items": 2,
        }
        with pytest.raises(MissingDataError):
            reopened.table("other")

    def test_rejects_table_names_that_need_quoting(self, spark, workspace):
        with pytest.raises(ValueError, match="plain SQL name"):
            workspace.warehouse.main.replace("../elsewhere", spark.range(1))


class TestFactTable:
    @pytest.fixture
    def facts(self, workspace):
        return FactTable(workspace.warehouse.main, "facts", "day")

    @pytest.fixture
    def days(self, table):
        return lambda *days: table("day date", *((day,) for day in days))

    def test_loads_all_rows_into_missing_or_empty_table(self, facts, days):
        facts.load(days())
        assert not facts.has_rows()
        facts.load(days(DAY_1, DAY_1, None))
        assert facts.has_rows()
        assert values(facts.read(), "day") == [DAY_1, DAY_1, None]

    def test_incremental_load_appends_only_rows_after_watermark(self, facts, days):
        facts.load(days(DAY_2))
        staged_df = days(DAY_1, DAY_2, DAY_3, DAY_3, None)
        assert facts.pending(staged_df).count() == 2
        facts.load(staged_df)
        facts.load(staged_df)
        assert [receipt.rows_added for receipt in facts.receipts()] == [1, 2, 0]
        assert values(facts.read(), "day") == [DAY_2, DAY_3, DAY_3]

    def test_appends_nothing_when_watermark_column_is_all_null(self, facts, days):
        facts.load(days(None))
        assert facts.load(days(DAY_1)).rows_added == 0

    def test_matches_columns_by_name_and_allows_new_columns(self, facts, table):
        facts.load(table("day date, a int, b int", (DAY_1, 1, 2)))
        facts.load(table("b int, c int, day date, a int", (20, 30, DAY_2, 10)))
        assert row_multiset(facts.read()) == row_multiset(
            [(DAY_1, 1, 2, None), (DAY_2, 10, 20, 30)]
        )

    def test_uncommitted_load_is_ignored_and_does_not_advance_watermark(
        self, facts, days
    ):
        facts.load(days(DAY_1))
        days(DAY_3).write.parquet((facts.schema.location / "facts" / "load_id=2").path)
        assert values(facts.read(), "day") == [DAY_1]
        facts.load(days(DAY_2, DAY_3))
        assert values(facts.read(), "day") == [DAY_1, DAY_2, DAY_3]

    def test_corrupt_receipt_fails_load_without_modifying_table(self, facts, days):
        facts.load(days(DAY_1))
        table_path = Path(facts.schema.location.path, "facts")
        # Deliberately corrupt the load receipt to simulate an unreadable table.
        (table_path / "load_id=1" / "_receipt.json").write_text("not a receipt")
        files_before = set(table_path.rglob("*.parquet"))
        with pytest.raises(Exception, match="Checksum|Expecting value"):
            facts.load(days(DAY_2))
        assert set(table_path.rglob("*.parquet")) == files_before

    def test_fully_reloads_when_all_data_files_are_missing(self, facts, days):
        staged_df = days(DAY_1, DAY_2, None)
        facts.load(staged_df)
        for file in Path(facts.schema.location.path).rglob("*.parquet"):
            file.unlink()
        assert not facts.has_rows()
        assert facts.load(staged_df).row_count == facts.load(staged_df).row_count == 3
        assert row_multiset(facts.read()) == row_multiset(staged_df)

    def test_load_raises_on_partial_data_loss(self, facts, days):
        facts.load(days(DAY_1))
        facts.load(days(DAY_2))
        for file in Path(facts.schema.location.path).glob("facts/load_id=1/*.parquet"):
            file.unlink()
        with pytest.raises(MissingDataError, match="has 1 rows, not 2"):
            facts.load(days(DAY_3))


def test_reads_last_saved_watermark_per_table(folder):
    precise_timestamp = datetime(2024, 1, 2, 3, 4, 5, 6)
    for watermark in (*map(jan, range(1, 12)), precise_timestamp, precise_timestamp):
        Watermarks(folder).save("shop", "orders", watermark)
    assert Watermarks(folder).read("shop", "orders") == precise_timestamp
    assert Watermarks(folder).read("shop", "users") is None


class TestVersionedTable:
    def test_self_overwrite_retains_only_two_versions(self, spark, folder):
        versioned_table = VersionedTable(folder)
        versioned_table.write(spark.range(1))
        for _ in range(3):
            versioned_table.write(versioned_table.read().union(versioned_table.read()))
        assert (versioned_table.read().count(), len(folder.names())) == (8, 2)

    def test_failed_or_rejected_write_preserves_previous_version(self, spark, folder):
        def reject_write(_written_df):
            raise ValueError(INJECTED_FAILURE_MESSAGE)

        versioned_table = VersionedTable(folder)
        versioned_table.write(spark.range(1))
        versioned_table.write(spark.range(2))
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            versioned_table.write(fail_on_read(spark.range(3)))
        with pytest.raises(ValueError, match=INJECTED_FAILURE_MESSAGE):
            versioned_table.write(spark.range(4), confirm=reject_write)
        assert versioned_table.read().count() == 2

    def test_skips_replayed_version(self, spark, folder):
        VersionedTable(folder).write(spark.range(1), version=5)
        VersionedTable(folder).write(spark.range(2), version=5)
        assert VersionedTable(folder).read().count() == 1


class TestMergedTable:
    @pytest.fixture
    def add(self, table, folder):
        """Provide a helper that merges a batch and returns the per-key totals and bucket files."""

        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("n").alias("n"))

        def add_batch(compaction_ratio, batch_id, *rows):
            merged_table = MergedTable(
                folder, ["key"], sum_by_key, compaction_ratio, buckets=8
            )
            merged_table.add(table("key int, n bigint", *rows), batch_id)
            return dict(merged_table.read().collect()), set(
                Path(folder.path).glob("buckets/*/*/part-*")
            )

        return add_batch

    def test_applies_small_batches_without_rewriting_buckets(self, add, folder):
        totals, files = add(100, 0, (1, 1), (2, 1))
        assert totals == {1: 1, 2: 1}
        for _ in range(2):
            assert add(100, 1, (2, 10), (3, 10)) == ({1: 1, 2: 11, 3: 10}, files)
        assert add(100, 2) == ({1: 1, 2: 11, 3: 10}, files)
        assert (
            add(100, 3, (3, 100))
            == add(100, 3, (3, 100))
            == ({1: 1, 2: 11, 3: 110}, files)
        )
        for batch_id in range(4, 10):
            result = add(100, batch_id, (1, 1000))
        assert result == ({1: 6001, 2: 11, 3: 110}, files)
        assert len((folder / "runs").names()) <= 4

    def test_compaction_rewrites_only_affected_buckets(self, add):
        _, files_before = add(0, 0, *((key, 1) for key in range(100)))
        totals, files_after = add(0, 1, (7, 1))
        assert totals == dict.fromkeys(range(100), 1) | {7: 2}
        assert (
            files_before < files_after
            and len({file.parent for file in files_after - files_before}) == 1
        )

    def test_retry_after_uncommitted_compaction_applies_batch_once(
        self, add, monkeypatch
    ):
        def inject_failure(*_):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        add(0, 0, (1, 1))
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match=INJECTED_FAILURE_MESSAGE
        ):
            patch.setattr(Location, "write_text", inject_failure)
            add(0, 1, (1, 10))
        assert add(0, 0)[0] == {1: 1}
        assert add(0, 1, (1, 10))[0] == {1: 11}
        assert add(0, 2, (1, 100))[0] == {1: 111}


@pytest.mark.parametrize("daily", [False, True])
class TestPartitionedTable:
    FEBRUARY, MARCH = date(2024, 2, 1), date(2024, 3, 1)

    @pytest.fixture
    def rows(self, table):
        return lambda tag, *days: table(
            "day date, tag string", *((day, tag) for day in days)
        )

    @pytest.fixture
    def stored(self, folder, rows, daily):
        partitioned_table = PartitionedTable(folder, "day", daily)
        partitioned_table.replace_all(
            rows("old", None, date(2023, 12, 1), DAY_1, DAY_2, self.FEBRUARY)
        )
        return partitioned_table

    def test_replace_days_rewrites_only_affected_partitions(self, stored, rows, folder):
        unaffected_files = set(Path(folder.path).glob("data/period=2023-12-01/*"))
        stored.replace_days([DAY_2, self.MARCH], rows("new", DAY_1, DAY_2, self.MARCH))
        assert values(stored.read().filter("tag = 'new'"), "day") == [DAY_2, self.MARCH]
        assert stored.read().count() == 6
        assert unaffected_files and all(file.exists() for file in unaffected_files)

    def test_replace_from_allows_new_columns(self, stored, rows):
        stored.replace_from(DAY_2, rows("new", DAY_3).withColumn("extra", F.lit(5)))
        assert row_multiset(stored.read().drop("day")) == {
            ("old", None): 3,
            ("new", 5): 1,
        }

    def test_replace_from_clears_partitions_without_new_rows(self, stored, rows):
        stored.replace_from(DAY_2, rows("new", DAY_3))
        assert values(stored.read(), "day") == [date(2023, 12, 1), DAY_1, DAY_3, None]
        assert stored.last_day() == DAY_3

    def test_replace_all_is_atomic(self, stored, rows):
        rows_before = row_multiset(stored.read())
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            stored.replace_all(fail_on_read(rows("new", DAY_3)))
        assert row_multiset(stored.read()) == rows_before
        for days in ([DAY_3], [None]):
            stored.replace_all(rows("new", *days))
            assert row_multiset(stored.read()) == row_multiset(rows("new", *days))

    def test_interrupted_swap_is_visible_and_completed_by_next_write(
        self, stored, rows, monkeypatch
    ):
        def inject_failure(*_):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match=INJECTED_FAILURE_MESSAGE
        ):
            patch.setattr(PartitionedTable, "_overwrite", inject_failure)
            stored.replace_from(DAY_2, rows("new", self.MARCH))
        assert values(stored.read(), "day") == [
            date(2023, 12, 1),
            DAY_1,
            self.MARCH,
            None,
        ]
        assert stored.last_day() == self.MARCH
        stored.replace_days([DAY_1], rows("newer"))
        assert values(stored.read(), "day") == [date(2023, 12, 1), self.MARCH, None]
