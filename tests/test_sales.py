"""Tests for the sales jobs and reports."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starmart.operators import frames
from starmart.plans.sales import (
    compaction,
    daily_mart,
    extract,
    late_rows,
    models,
    reports,
    validation,
)
from starmart.plans.sales.extract import SALES
from starmart.plans.sales.job import load_sales, run_sales_job
from starmart.sources.addresses import open_database
from starmart.sources.database import DatabaseAsOf, FolderDatabase
from starmart.storage.files import MissingDataError
from starmart.storage.partitioned import PartitionedTable
from starmart.storage.versioned import VersionedTable
from starmart.storage.workspace import Workspace
from tests.builders import (
    InMemoryTables,
    row_multiset,
    fail_on_read,
    reopen_with_fresh_catalog,
    jan,
    with_read_counter,
    sale,
    make_sales_df,
    get_shuffle_row_counts,
    started_jobs,
    get_file_mtimes,
    values,
)


def make_sales_source(spark, *rows):
    return InMemoryTables(sales=make_sales_df(spark, *rows))


def extract_at(source, run_at, workspace, **options):
    return extract.extract_facts(
        DatabaseAsOf(source, run_at), run_at, workspace, **options
    )


def get_loaded_time_ids(workspace):
    load_sales(jan(31), workspace, [SALES.facts])
    return values(SALES.fact_table(workspace.warehouse).read(), "time_id")


class TestExtract:
    def test_lowercases_column_names_and_keeps_extra_columns(
        self, spark, table, folder, workspace
    ):
        table("TIME_ID timestamp_ntz, Extra int", (jan(1), 5)).write.parquet(
            f"{folder.path}/sales"
        )
        extract_at(FolderDatabase(spark, folder.path + "/{table}"), jan(2), workspace)
        assert extract.read_landed_facts(workspace.lake).columns == ["time_id", "extra"]

    def test_empty_extract_does_not_save_watermark(self, spark, workspace):
        extract_at(make_sales_source(spark, sale(jan(5))), jan(1), workspace)
        assert extract.read_watermark(workspace) is None
        assert get_loaded_time_ids(workspace) == []

    def test_empty_delta_writes_no_batch_and_keeps_watermark(self, spark, workspace):
        source = make_sales_source(spark, sale(jan(1, 9)))
        extract_at(source, jan(2), workspace)
        assert extract_at(source, jan(3), workspace).batch is None
        assert (workspace.lake.root / "sales").names() == ["lake_batch=full"]
        assert extract.read_watermark(workspace) == jan(1, 9)

    def test_incremental_extract_scans_source_once(self, spark, workspace):
        null_rows = [
            *[sale(jan(3), None, product=None)] * 2,
            sale(None, committed=jan(3)),
        ]
        source = make_sales_source(spark, sale(jan(1)), *null_rows)
        extract_at(source, jan(2), workspace)
        with started_jobs(spark) as jobs:
            landed = extract_at(source, jan(4), workspace)
        assert row_multiset(
            workspace.lake.batch("sales", landed.batch)
        ) == row_multiset(make_sales_df(spark, *null_rows[:2]))
        assert len(jobs) == 1

    @pytest.mark.parametrize("large_input_bytes", [0, frames.LARGE_INPUT_BYTES])
    def test_empty_or_failed_delta_leaves_no_temp_files(
        self, spark, workspace, monkeypatch, large_input_bytes
    ):
        monkeypatch.setattr(frames, "LARGE_INPUT_BYTES", large_input_bytes)
        sales_df = make_sales_df(spark, sale(jan(1)), sale(jan(9)))
        downcast_df = sales_df.withColumn("prod_id", F.col("prod_id").cast("int"))
        extract_at(InMemoryTables(sales=sales_df), jan(2), workspace)
        mtimes_before = get_file_mtimes(workspace.lake.root)
        for df, run_at in ((sales_df, jan(3)), (downcast_df, jan(4))):
            assert extract_at(InMemoryTables(sales=df), run_at, workspace).batch is None
        with pytest.raises(Exception, match="stopped for the test"):
            extract_at(InMemoryTables(sales=fail_on_read(sales_df)), jan(10), workspace)
        assert get_file_mtimes(workspace.lake.root) == mtimes_before
        assert workspace.lake.root.names() == ["sales"]

    def test_retried_incremental_extract_overwrites_its_batch(self, spark, workspace):
        source = make_sales_source(spark, *(sale(jan(day)) for day in range(1, 6)))
        extract_at(source, jan(1), workspace)
        for last_day in range(2, 6):
            extract.land_facts(DatabaseAsOf(source, jan(last_day)), workspace)
            time_ids = values(extract.read_landed_facts(workspace.lake), "time_id")
            assert time_ids == [jan(day) for day in range(1, last_day + 1)]
        assert workspace.lake.root.names() == ["sales"]

    def test_rerun_writes_temp_files_only_for_new_rows(
        self, spark, workspace, monkeypatch
    ):
        source = make_sales_source(spark, sale(jan(1)))
        extract_at(source, jan(5), workspace)
        with monkeypatch.context() as patch:
            patch.setattr(
                workspace.lake, "draft", lambda _: pytest.fail("a draft was written")
            )
            assert extract_at(source, jan(5), workspace).batch is None
        assert (
            extract_at(
                make_sales_source(spark, sale(jan(1)), sale(jan(2))), jan(5), workspace
            ).rows
            == 1
        )

    def test_late_rows_do_not_rewind_watermark(self, spark, workspace):
        source = make_sales_source(spark, sale(jan(5)), sale(jan(1), committed=jan(7)))
        for run_at in (jan(6), jan(8)):
            extract_at(source, run_at, workspace)
        assert extract.read_watermark(workspace) == jan(5)

    def test_rewound_watermark_raises_instead_of_duplicating_rows(
        self, spark, workspace
    ):
        source = make_sales_source(spark, sale(jan(1)), sale(jan(5)))
        extract_at(source, jan(6), workspace)
        workspace.watermarks.save(extract.SOURCE_NAME, SALES.facts, jan(2))
        with pytest.raises(RuntimeError, match="set back"):
            extract_at(source, jan(7), workspace)

    def test_failed_write_does_not_advance_watermark(self, spark, workspace):
        failing_source = InMemoryTables(
            sales=fail_on_read(make_sales_df(spark, sale(jan(1))))
        )
        with pytest.raises(Exception, match="stopped for the test"):
            extract_at(failing_source, jan(2), workspace)
        assert extract.read_watermark(workspace) is None

    @pytest.mark.parametrize(("from_midnight", "rows"), [(True, 3), (False, 1)])
    def test_rows_reextracted_from_midnight_load_once(
        self, spark, workspace, from_midnight, rows
    ):
        time_ids = [jan(2), jan(2, 6), jan(2, 12), jan(2, 18)]
        source = make_sales_source(spark, *map(sale, time_ids))
        extract_at(source, jan(2, 12), workspace)
        assert (
            extract_at(source, jan(3), workspace, from_midnight=from_midnight).rows
            == rows
        )
        assert get_loaded_time_ids(workspace) == time_ids


class TestLoad:
    @pytest.mark.parametrize("stopped_after", ["landing", "watermark", "load"])
    def test_restart_does_not_lose_or_duplicate_rows(
        self, spark, workspace, stopped_after
    ):
        late_row = sale(jan(1), committed=jan(3))
        source = make_sales_source(
            spark, sale(None), sale(jan(2)), late_row, *[sale(jan(3))] * 2, sale(jan(5))
        )
        extract_at(source, jan(2), workspace)
        get_loaded_time_ids(workspace)

        landed = extract.land_facts(DatabaseAsOf(source, jan(4)), workspace)
        if stopped_after != "landing":
            extract.commit_facts(landed, jan(4), workspace)
        if stopped_after == "load":
            get_loaded_time_ids(workspace)

        restarted = Workspace(
            workspace.home,
            workspace.lake,
            reopen_with_fresh_catalog(workspace.warehouse),
        )
        extract_at(source, jan(6), restarted)
        assert get_loaded_time_ids(restarted) == [jan(2), jan(3), jan(3), jan(5), None]

    def test_skips_already_loaded_batches(self, spark, workspace):
        source = make_sales_source(spark, sale(jan(1)), sale(jan(3)), sale(jan(5)))
        for run_at in (jan(2), jan(4), jan(6)):
            extract_at(source, run_at, workspace)
            get_loaded_time_ids(workspace)
            # Deliberately corrupt the loaded batches so that rereading them would fail.
            for file in Path(workspace.lake.root.path).rglob("*.parquet"):
                file.write_bytes(b"no longer Parquet")
        assert get_loaded_time_ids(workspace) == [jan(1), jan(3), jan(5)]

    def test_staging_reads_lake_files_in_place_across_reloads(self, spark, workspace):
        time_ids = [jan(2, 6), jan(2, 18), jan(3)]
        source = make_sales_source(spark, *map(sale, time_ids))
        for run_at in (jan(2, 12), jan(4), jan(4)):
            extract_at(source, run_at, workspace, from_midnight=True)
            get_loaded_time_ids(workspace)
        reopened = reopen_with_fresh_catalog(workspace.warehouse)
        staged_df = reopened.staging.table("sales")
        assert (
            values(staged_df.filter(extract.FIRST_EXTRACT_PREDICATE), "time_id")
            == time_ids
        )
        assert not list(Path(reopened.staging.location.path).rglob("*.parquet"))

    @pytest.mark.parametrize("in_catalog", [True, False])
    def test_corrupt_fact_table_fails_load_before_any_write(
        self, spark, workspace, in_catalog
    ):
        source = make_sales_source(spark, sale(jan(1)), sale(jan(3)))
        extract_at(source, jan(2), workspace)
        get_loaded_time_ids(workspace)
        extract_at(source, jan(4), workspace)
        workspace.lake.write_snapshot("channels", spark.range(1), date(2024, 1, 4))
        warehouse_dir = Path(workspace.warehouse.root.path)
        # Deliberately corrupt the warehouse files without changing their sizes.
        for file in warehouse_dir.rglob("*.parquet"):
            file.write_bytes(b"x" * file.stat().st_size)
        if not in_catalog:
            workspace = replace(
                workspace, warehouse=reopen_with_fresh_catalog(workspace.warehouse)
            )
        paths_before = set(warehouse_dir.rglob("*"))
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            load_sales(jan(4), workspace, ["channels", "sales"])
        assert set(warehouse_dir.rglob("*")) == paths_before

    def test_table_missing_from_lake_raises(self, spark, workspace):
        extract_at(make_sales_source(spark, sale(jan(1))), jan(2), workspace)
        with pytest.raises(MissingDataError):
            load_sales(jan(2), workspace)
        assert workspace.warehouse.main.table_names() == []

    def test_unknown_source_raises(self, spark, workspace):
        with pytest.raises(ValueError, match="unknown source"):
            run_sales_job("somewhere", jan(1), workspace)
        with pytest.raises(ValueError, match="unknown source"):
            open_database(spark, "somewhere")


def test_staging_accepts_uppercase_names_and_rejects_missing_columns(table):
    channels_df = table(
        "CHANNEL_CLASS string, EXTRA int, CHANNEL_ID int, CHANNEL_DESC string"
    )
    assert models.select_staging_columns("channels", channels_df).columns == list(
        models.STAGED_COLUMNS["channels"]
    )
    with pytest.raises(AnalysisException):
        models.select_staging_columns("channels", channels_df.drop("CHANNEL_DESC"))


class TestReports:
    def test_channels_are_dense_ranked_with_nulls_last(self, spark, table):
        amounts = {1: "30", 2: "10", 3: "20", 4: "10", 5: None, 6: "99", None: "99"}
        sales_df = make_sales_df(
            spark, *(sale(jan(1), amount, channel=c) for c, amount in amounts.items())
        )
        channel_rows = [
            (1, "a"),
            (2, "b"),
            (3, "b"),
            (4, None),
            (5, "A"),
            (7, "unused"),
        ]
        channels_df = table("channel_id bigint, channel_desc string", *channel_rows)
        expected = [("a", 30, 1), ("b", 30, 1), (None, 10, 2), ("A", None, 3)]
        assert reports.rank_channels(sales_df, channels_df).collect() == expected
        assert reports.channel_revenue(sales_df, channels_df).collect() == [
            row[:2] for row in expected
        ]

    def test_top_products_group_and_break_ties_by_name(self, spark, table):
        names = [None, *"kjihgfedcba", "k"]
        sales_df = make_sales_df(
            spark, *(sale(jan(1), product=id_) for id_ in range(len(names)))
        )
        products_df = table("prod_id bigint, prod_name string", *enumerate(names))
        top_products = reports.best_products(sales_df, products_df).collect()
        assert top_products == [("k", 2), *((name, 1) for name in "abcdefghi")]

    def test_yearly_revenue_joins_on_exact_time_id(self, spark, table):
        sales_df = make_sales_df(
            spark, sale(jan(1)), sale(jan(1, 9)), sale(jan(2)), sale(None)
        )
        times_df = table(
            "time_id timestamp_ntz, calendar_year bigint",
            (jan(2), None),
            (jan(1), 1999),
        )
        assert reports.yearly_revenue(sales_df, times_df).collect() == [
            (1999, 1),
            (None, 1),
        ]


class TestLateRows:
    def test_commit_at_6am_cutoff_is_included_in_same_day_run(self, spark):
        after_cutoff = datetime(2024, 1, 3, 6, 0, 0, 1)
        on_time_rows = [
            sale(time, committed=jan(3, 6)) for time in (jan(1), jan(2), None)
        ]
        late_sales = [
            sale(time, committed=after_cutoff)
            for time in (jan(1), jan(2), jan(2, 1), None)
        ]
        missed_df = late_rows.missed_sales_per_run(
            make_sales_df(spark, *on_time_rows, *late_sales)
        )
        reasons = ("late", "equal_time", "no_time")
        assert row_multiset(missed_df) == row_multiset(
            [(date(2024, 1, 4), reason, jan(2), 1, 1) for reason in reasons]
        )

    def test_reload_captures_late_rows_within_lookback_window(self, spark, folder):
        late_sales = [
            sale(time, committed=jan(21))
            for time in (jan(12, 23), jan(13), None, jan(21))
        ]
        source = make_sales_source(
            spark, sale(None), sale(jan(20, 9)), sale(jan(20, 9)), *late_sales
        )
        facts = PartitionedTable(folder, "time_id")
        for run_at in (jan(1), jan(20, 12), jan(22), jan(22)):
            late_rows.reload_recent(DatabaseAsOf(source, run_at), facts)
        assert values(facts.read(), "time_id") == [
            jan(13),
            jan(20, 9),
            jan(20, 9),
            jan(21),
            None,
        ]

    def test_repair_backfills_only_missing_rows_and_is_idempotent(
        self, spark, workspace
    ):
        rows = [
            sale(jan(1)),
            sale(jan(1)),
            sale(None, None),
            sale(None, None),
            sale(jan(2)),
        ]
        facts = SALES.fact_table(workspace.warehouse)
        source_df = make_sales_df(spark, *rows)
        facts.load(make_sales_df(spark, *rows[1:3]))
        assert row_multiset(
            late_rows.repair_facts(source_df, workspace)
        ) == row_multiset(make_sales_df(spark, *rows[::2]))
        assert late_rows.repair_facts(source_df, workspace).isEmpty()
        assert row_multiset(facts.read()) == row_multiset(source_df)

    def test_checksummed_source_is_rescanned_only_for_missing_rows(
        self, spark, workspace
    ):
        rows = [sale(jan(1)), sale(jan(2)), sale(jan(3))]
        source_df, read_counter = with_read_counter(make_sales_df(spark, *rows))
        facts = SALES.fact_table(workspace.warehouse)
        facts.load(make_sales_df(spark, *rows[1:]))
        source_checksums = late_rows.compute_sales_checksums(source_df)
        backfill_df = late_rows.repair_facts(source_df, workspace, source_checksums)
        assert late_rows.repair_facts(source_df, workspace, source_checksums).isEmpty()
        report_df = late_rows.build_reconciliation_report(
            source_df, backfill_df, facts.read(), source_checksums
        )
        assert report_df.collect() == [(date(2024, 1, 1), 3, 2, 1, 1, 3)]
        assert read_counter.value == 2 * len(rows)

    def test_fact_table_is_not_rescanned_when_checksums_match(self, spark, workspace):
        facts = SALES.fact_table(workspace.warehouse)
        source_df = make_sales_df(spark, sale(jan(1)))
        facts.load(source_df)
        checksums = late_rows.compute_sales_checksums(
            source_df
        ), late_rows.compute_sales_checksums(facts.read())
        # Deliberately corrupt the warehouse files so that scanning them would fail.
        for file in Path(workspace.warehouse.root.path).rglob("*.parquet"):
            file.write_bytes(b"no longer Parquet")
        backfill_df = late_rows.repair_facts(source_df, workspace, *checksums)
        report_df = late_rows.build_reconciliation_report(
            source_df, backfill_df, facts.read(), *checksums
        )
        assert report_df.collect() == [(date(2024, 1, 1), 1, 1, 0, 0, 1)]

    def test_stale_target_checksums_do_not_create_duplicates(self, spark, workspace):
        rows = [sale(jan(1)), sale(jan(1)), sale(None)]
        facts = SALES.fact_table(workspace.warehouse)
        source_df = make_sales_df(spark, *rows)
        facts.load(make_sales_df(spark, rows[0]))
        target_checksums = late_rows.compute_sales_checksums(facts.read())
        for _ in range(2):
            late_rows.repair_facts(source_df, workspace, stored_tally=target_checksums)
        assert row_multiset(facts.read()) == row_multiset(source_df)

    @pytest.mark.parametrize("tallied", [True, False])
    def test_report_counts_null_duplicate_and_target_only_rows(
        self, spark, workspace, tallied
    ):
        rows = [
            *[sale(jan(1), "2.50")] * 3,
            *[sale(None, None, product=None)] * 2,
            sale(jan(9)),
        ]
        facts = SALES.fact_table(workspace.warehouse)
        source_df = make_sales_df(spark, *rows)
        facts.load(make_sales_df(spark, *rows[2:4], sale(datetime(2024, 2, 29))))
        source_checksums = (
            late_rows.compute_sales_checksums(source_df) if tallied else None
        )
        backfill_df = late_rows.repair_facts(source_df, workspace, source_checksums)
        target_checksums = (
            late_rows.compute_sales_checksums(facts.read()) if tallied else None
        )
        assert late_rows.repair_facts(
            source_df, workspace, source_checksums, target_checksums
        ).isEmpty()
        assert row_multiset(
            late_rows.build_reconciliation_report(
                source_df, backfill_df, facts.read(), source_checksums, target_checksums
            )
        ) == row_multiset(
            [
                (date(2024, 1, 1), 4, 1, 3, 6, 4),
                (date(2024, 2, 1), 0, 1, 0, 0, 1),
                (None, 2, 1, 1, 0, 2),
            ]
        )

    def test_repair_finds_late_row_without_shuffling_full_day(
        self, spark, workspace, monkeypatch
    ):
        on_time_rows = [sale(jan(1), customer=customer_id) for customer_id in range(50)]
        late_row = sale(jan(1), committed=jan(9))
        SALES.fact_table(workspace.warehouse).load(make_sales_df(spark, *on_time_rows))
        write_batch = workspace.lake.write_batch
        shuffle_row_counts = []

        def measure_and_write(table, rows, name):
            shuffle_row_counts.extend(get_shuffle_row_counts(rows))
            write_batch(table, rows, name)

        monkeypatch.setattr(workspace.lake, "write_batch", measure_and_write)
        backfill_df = late_rows.repair_facts(
            make_sales_df(spark, *on_time_rows, late_row), workspace
        )
        assert row_multiset(backfill_df) == row_multiset(make_sales_df(spark, late_row))
        assert sum(shuffle_row_counts) == 1

    @pytest.mark.parametrize("loaded_without", [[], ["committed_at"]])
    def test_repair_does_not_require_commit_timestamps(
        self, table, workspace, loaded_without
    ):
        schema = "time_id timestamp_ntz, committed_at timestamp_ntz"
        rows = [
            (jan(1), jan(5)),
            (jan(2), None),
            (jan(2), None),
            (jan(3), jan(3)),
            (None, None),
        ]
        facts = SALES.fact_table(workspace.warehouse)
        source_df = table(schema, *rows)
        facts.load(table(schema, *rows[:2]).drop(*loaded_without))
        facts.load(table(schema))
        source_checksums = late_rows.compute_sales_checksums(source_df)
        assert row_multiset(
            late_rows.repair_facts(source_df, workspace, source_checksums)
        ) == row_multiset(rows[2:])
        assert late_rows.repair_facts(source_df, workspace, source_checksums).isEmpty()

    def test_empty_source_skips_repair_and_yields_empty_report(self, spark, workspace):
        facts = SALES.fact_table(workspace.warehouse)
        source_df = make_sales_df(spark)
        facts.load(source_df)
        source_checksums = late_rows.compute_sales_checksums(source_df)
        backfill_df = late_rows.repair_facts(source_df, workspace, source_checksums)
        assert late_rows.build_reconciliation_report(
            source_df, backfill_df, facts.read(), source_checksums
        ).isEmpty()
        assert len(facts.receipts()) == 1

    def test_refresh_recomputes_affected_dates_for_all_channels(self, spark, folder):
        on_time_rows = [sale(jan(1)), sale(jan(2)), sale(jan(2), channel=None)]
        late_sales = [sale(jan(2, 9), committed=jan(9)), sale(None, committed=jan(9))]
        mart = PartitionedTable(folder, "sale_date")
        daily_mart.build_daily_revenue(make_sales_df(spark, *on_time_rows), mart)
        for _ in range(2):
            refreshed_dates = daily_mart.refresh_daily_revenue(
                make_sales_df(spark, *on_time_rows, *late_sales), jan(5), mart
            )
        assert refreshed_dates == [date(2024, 1, 2)]
        assert row_multiset(mart.read()) == row_multiset(
            [
                (date(2024, 1, 1), 1, 1, 1, 1, False),
                (date(2024, 1, 2), 1, 2, 1, 2, True),
                (date(2024, 1, 2), None, 1, 1, 1, True),
            ]
        )


def test_quarantine_assigns_first_matching_status(spark, table, workspace):
    dimensions = {
        name: (
            table("time_id timestamp_ntz", (jan(1),))
            if name == "times"
            else table(f"{key} bigint", (1,), (1,))
        )
        for name, key in models.DIMENSION_KEYS.items()
    }
    invalid_by_status = {
        "null_key": sale(None, product=9),
        "unknown_product": sale(jan(2), product=9, customer=9),
        "unknown_customer": sale(jan(2), customer=9),
        "unknown_time": sale(jan(1, 9), channel=9),
        "unknown_channel": sale(jan(1), None, channel=9),
        "null_measure": sale(jan(1), quantity=None),
    }
    valid_rows = [sale(jan(1), "-1.00", quantity="0")] * 2
    sales_df = make_sales_df(spark, *invalid_by_status.values(), *valid_rows)
    valid_df, quarantined_df = validation.quarantine_invalid(
        sales_df, dimensions, workspace.warehouse.staging
    )
    assert row_multiset(valid_df) == row_multiset(make_sales_df(spark, *valid_rows))
    expected = zip(
        make_sales_df(spark, *invalid_by_status.values()).collect(), invalid_by_status
    )
    assert row_multiset(quarantined_df) == row_multiset(
        [(*row, status) for row, status in expected]
    )


def test_late_arriving_customer_replaces_inferred_member(spark, table):
    sales_df = make_sales_df(
        spark, sale(jan(2), customer=7), sale(jan(1), customer=None)
    )
    schema = "cust_id bigint, name string"
    before_df = validation.add_inferred_customers(table(schema, (1, "a")), sales_df)
    after_df = validation.add_inferred_customers(
        table(schema, (1, "a"), (7, "b")), sales_df
    )
    assert row_multiset(before_df) == row_multiset(
        [(1, "a", False, None), (7, None, True, jan(2))]
    )
    assert row_multiset(after_df) == row_multiset(
        [(1, "a", False, None), (7, "b", False, jan(2))]
    )


def test_compaction_preserves_rows_and_source_batches(spark, workspace):
    february_sale = sale(datetime(2024, 2, 1))
    batches = {
        "a": [sale(jan(1)), sale(None, None)],
        "b": [sale(jan(1)), february_sale],
    }
    for name, rows in batches.items():
        workspace.lake.write_batch("sales", make_sales_df(spark, *rows), name)
    paths_before = set(Path(workspace.lake.root.path).rglob("*"))
    compacted = VersionedTable(workspace.home / "by_month")
    for _ in range(2):
        compaction.compact_facts(workspace.lake, compacted)
    assert set(Path(workspace.lake.root.path).rglob("*")) == paths_before
    assert row_multiset(compacted.read().drop("sale_month")) == row_multiset(
        workspace.lake.batches("sales")
    )
    assert row_multiset(compaction.compaction_summary(compacted)) == row_multiset(
        [
            (date(2024, 1, 1), 2, Decimal(2), 2, 1),
            (date(2024, 2, 1), 1, Decimal(1), 1, 1),
            (None, 1, None, 1, 1),
        ]
    )
