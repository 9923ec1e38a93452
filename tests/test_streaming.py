"""Test streaming jobs with edge-case micro-batches, restarting each job to replay every batch."""

import shutil
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from starmart.plans.sales.models import DIMENSION_KEYS
from starmart.sources.pages import RESPONSE_COLUMNS
from starmart.streaming import sales, shop
from starmart.streaming.job import read_parquet_stream
from tests.builders import (
    row_multiset,
    jan,
    page,
    get_physical_plan,
    make_response,
    sale,
    make_sales_df,
    values,
)


@pytest.fixture
def feed(spark, table, folder):
    """Provide a helper that runs a job over input batches. Each batch is first processed with a
    throwaway checkpoint to simulate a crash between writing the output and committing the batch.
    """

    def run_with_replay(make_job, schema, *batches):
        landing_path = (folder / "landing").path
        job_dir = folder / "job"
        checkpoint_dir = Path(job_dir.path, "progress")
        for batch_index, rows in enumerate(batches):
            table(schema, *rows).write.mode("append").parquet(landing_path)
            temp_checkpoint_dir = Path(folder.path, f"lost-progress-{batch_index}")
            if checkpoint_dir.exists():
                shutil.copytree(checkpoint_dir, temp_checkpoint_dir)
            writer = make_job(job_dir).sink(
                read_parquet_stream(spark, landing_path, schema)
            )
            writer.trigger(availableNow=True).start(
                checkpointLocation=str(temp_checkpoint_dir)
            ).awaitTermination()
            make_job(job_dir).catch_up(read_parquet_stream(spark, landing_path, schema))
        make_job(job_dir).catch_up(read_parquet_stream(spark, landing_path, schema))
        return make_job(job_dir)

    return run_with_replay


def test_ingest_writes_late_undated_and_duplicate_rows_exactly_once(spark, feed):
    batches = [sale(jan(5, 9)), sale(jan(5, 9))], [
        sale(jan(5, 9)),
        sale(jan(1)),
        sale(None),
    ]
    result_df = feed(sales.SalesIngest, sales.POSTING_COLUMNS, *batches).result()
    assert row_multiset(result_df.drop("sale_date")) == row_multiset(
        make_sales_df(spark, *sum(batches, []))
    )
    assert values(result_df, "sale_date") == [
        date(2024, 1, 1),
        *[date(2024, 1, 5)] * 3,
        None,
    ]


def test_dedup_removes_duplicates_committed_years_apart(spark, feed):
    first_batch = [sale(jan(1)), sale(jan(1), committed=jan(2)), sale(None, None)]
    late_commit = datetime(2030, 1, 1)
    second_batch = [
        sale(jan(1), committed=late_commit),
        sale(None, None, late_commit),
        sale(None),
        sale(jan(1, 9)),
    ]
    result_df = feed(
        sales.SalesDeduplicator,
        sales.POSTING_COLUMNS,
        [],
        first_batch,
        second_batch,
        first_batch,
    ).result()
    assert row_multiset(result_df) == row_multiset(
        make_sales_df(spark, *first_batch, *second_batch)
        .drop("committed_at")
        .distinct()
    )


def test_dedup_lookup_pushes_down_batch_dates_and_returns_only_matches(spark, feed):
    existing_sales = [sale(jan(day, hour)) for day in (1, 2, 3, 9) for hour in (0, 23)]
    job = feed(sales.SalesDeduplicator, sales.POSTING_COLUMNS, existing_sales)
    batch_df = make_sales_df(spark, sale(jan(2, 23)), sale(jan(3), "7.00")).drop(
        "committed_at"
    )
    candidates_df = job.possible_repeats(batch_df)
    assert values(candidates_df, "time_id") == [jan(2, 23)]
    assert "GreaterThanOrEqual(time_id,2024-01-02T00:00)" in get_physical_plan(
        candidates_df
    )


def test_small_state_job_reduces_shuffle_partitions_without_changing_shared_session(
    spark, table, folder
):
    class SessionCheckingJob(sales.ChannelDailyRevenue):
        def sink(self, stream_df):
            sessions = spark, stream_df.sparkSession
            assert [s.conf.get("spark.sql.shuffle.partitions") for s in sessions] == [
                "8",
                "4",
            ]
            return super().sink(stream_df)

    make_sales_df(spark, sale(jan(1))).write.parquet((folder / "landing").path)
    job = SessionCheckingJob(
        folder / "job", table("channel_id bigint, channel_desc string")
    )
    job.catch_up(
        read_parquet_stream(spark, (folder / "landing").path, sales.POSTING_COLUMNS)
    )
    assert (folder / "job/progress/state/0").names() == [
        "0",
        "1",
        "2",
        "3",
        "_metadata",
    ]


def test_late_sale_updates_revenue_for_its_event_date(feed, table):
    channels_df = table(
        "channel_id bigint, channel_desc string", (1, "a"), (2, "a"), (3, None)
    )
    job = feed(
        partial(sales.ChannelDailyRevenue, channels=channels_df),
        sales.POSTING_COLUMNS,
        [sale(jan(1), "0.10"), sale(datetime(2030, 1, 1), None, channel=3), sale(None)],
        [
            sale(jan(1, 9), "0.90", channel=2),
            sale(jan(1), channel=9),
            sale(jan(1), channel=None),
        ],
    )
    expected = [(date(2024, 1, 1), "a", 2, 1), (date(2030, 1, 1), None, 1, None)]
    assert row_multiset(job.result()) == row_multiset(expected)


def test_quality_monitor_counts_each_batch_once(feed, table):
    dimensions = {
        name: table(f"{key} bigint", (1,)) for name, key in DIMENSION_KEYS.items()
    }
    dimensions["times"] = table("time_id timestamp_ntz", (jan(1),))
    just_after_cutoff = jan(2, 6) + timedelta(microseconds=1)
    job = feed(
        partial(sales.QualityMonitor, dimensions=dimensions),
        sales.POSTING_COLUMNS,
        [
            sale(jan(1), committed=jan(2, 6)),
            sale(None, committed=jan(2, 23), product=9),
        ],
        [
            sale(
                jan(1, 23),
                committed=just_after_cutoff,
                product=9,
                customer=9,
                channel=None,
            )
        ],
    )
    assert row_multiset(job.result()) == row_multiset(
        [(date(2024, 1, 2), 3, 2, 2, 1, 1, 0, 1)]
    )


def test_late_sale_merges_two_sessions(feed):
    start = datetime(2024, 2, 20)
    gap = timedelta(hours=720)
    next_session_start = start + 3 * gap + timedelta(microseconds=1)
    job = feed(
        sales.CustomerSessions,
        sales.POSTING_COLUMNS,
        [
            sale(start),
            sale(start + 2 * gap),
            sale(next_session_start, None),
            sale(None),
        ],
        [sale(start + gap), sale(start, customer=2), sale(start, customer=None)],
    )
    merged_session = (1, start, start + 2 * gap, 3, 3)
    expected = [
        merged_session,
        (1, next_session_start, next_session_start, 1, None),
        (2, start, start, 1, 1),
    ]
    assert row_multiset(job.result()) == row_multiset(expected)


def test_refetched_page_replaces_cart_lines_regardless_of_arrival_order(feed):
    def make_cart_page(page_id, skip, line_count):
        return page(
            page_id, "carts", [{"id": 1, "products": [{}] * line_count}], skip=skip
        )

    job = feed(
        shop.CartLines,
        RESPONSE_COLUMNS,
        [
            make_cart_page(1, 0, 1),
            make_cart_page(12, 100, 2),
            make_cart_page(20, 200, 1),
            make_cart_page(31, 300, 0),
        ],
        [
            make_cart_page(2, 0, 0),
            make_cart_page(11, 100, 5),
            make_response(21, "carts", "", skip=200),
            make_cart_page(30, 300, 3),
        ],
        [
            make_cart_page(12, 100, 2),
            make_response(40, "users", None, status=None),
            page(41, "users", []),
        ],
    )
    assert values(job.result(), "page_id") == [12, 12, 20]
    assert values(job.quarantine(), "page_id") == [21, 40]


def test_older_snapshot_does_not_overwrite_newer_snapshot(feed):
    def make_user(user_id, name, day):
        return (user_id, name, None, None, None, None, None, None, date(2024, 1, day))

    first_batch = [make_user(1, None, 2), make_user(2, "a", 1), make_user(None, "x", 1)]
    second_batch = [
        make_user(1, "old", 1),
        make_user(2, "b", 1),
        make_user(3, "new", 3),
    ]
    job = feed(shop.UserDimension, shop.USER_COLUMNS, first_batch, second_batch)
    assert row_multiset(job.result()) == row_multiset(
        [first_batch[0], *second_batch[1:]]
    )


def test_discount_is_averaged_over_order_lines_not_batches(feed, table):
    def make_order_line(product_id, gross_amount, net_amount):
        return (1, 1, product_id, 0, 1, 1, gross_amount, net_amount)

    products_df = table("product_id bigint, category string", (1, None), (2, "b"))
    job = feed(
        partial(shop.CategoryMart, products=products_df),
        shop.ORDER_COLUMNS,
        [
            make_order_line(1, 100, 100),
            make_order_line(1, 100, 100),
            make_order_line(9, 5, 5),
        ],
        [make_order_line(1, 100, 25), make_order_line(2, 0, 0)],
    )
    assert row_multiset(job.result()) == row_multiset(
        [(None, 3, 300, 25), ("b", 1, 0, None)]
    )
