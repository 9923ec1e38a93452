import uuid

import pytest

from starmart import cli
from starmart.sources.tables import DataFolder


@pytest.fixture
def starmart(spark, monkeypatch, capsys, tmp_path):
    """Provide a CLI runner that returns the exit code and stdout.

    Each shop or sales command gets a unique name to simulate a new process, so only the state in
    the home directory carries over.
    """
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*args):
        workspace_args = [
            "--home",
            tmp_path / "home",
            "--name",
            f"cli_{uuid.uuid4().hex}",
        ]
        argv = [*args, *workspace_args] if args[0] in ("shop", "sales") else args
        return cli.main([str(arg) for arg in argv]), capsys.readouterr().out

    return run


def test_shop_pipeline_steps_run_individually(starmart, data_root, tmp_path):
    starmart("shop", "extract", "--source", data_root / "sf0.001" / "api_pages.parquet")
    starmart("shop", "load")
    starmart("shop", "models")
    exit_code, output = starmart("shop", "check")
    assert exit_code == 1
    assert "dim_dates.date_id unique: passed" in output
    starmart("shop", "publish", "--target", tmp_path / "second")
    assert (tmp_path / "second" / "staging" / "ORDERS" / "slot-0" / "_SUCCESS").exists()
    assert "quarantine" in starmart("shop", "profile")[1]


def test_compare_detects_erased_rows_in_stale_warehouse(
    spark, starmart, data_root, tmp_path
):
    source = DataFolder(spark, str(data_root / "sf0.001"))
    target = ("--target", tmp_path / "second")
    for name in ("products", "users", "orders"):
        source.shop(name).write.parquet(str(tmp_path / name))
    starmart("shop", "refresh", "--source", tmp_path / "{table}")
    starmart("shop", "fanout", *target)
    assert (
        "rows_erased" in starmart("shop", "erase", "--requests", tmp_path / "users")[1]
    )
    starmart("shop", "load")
    starmart("shop", "compare", *target, "--out", tmp_path / "compared")
    diff_df = spark.read.parquet(str(tmp_path / "compared")).filter("only_cloud > 0")
    assert {row.model for row in diff_df.collect()} == {"stg_users", "stg_orders"}


def test_sales_job_and_report_commands(spark, starmart, data_root, tmp_path):
    source = ("--source", data_root / "sf0.001" / "db_{table}.parquet")
    starmart("sales", "run", *source, "--run-at", "2024-07-01T08:00+02:00")
    starmart("sales", "extract", *source, "--run-at", "2025-02-01")
    for step in ("load", "models", "compact"):
        assert starmart("sales", step) == (0, "")
    assert starmart("sales", "repair", *source)[1] != "0 rows added\n"
    assert starmart("sales", "repair", *source)[1] == "0 rows added\n"
    assert "new_type" in starmart("sales", "columns")[1]
    assert "fct_sales" in starmart("sales", "audit")[1]
    assert "channel_rank" in starmart("sales", "report")[1]
    assert starmart("sales", "audit", "--out", tmp_path / "audit") == (0, "")
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 10


def test_lists_queries_and_writes_query_output(spark, starmart, data_root, tmp_path):
    assert "top_products: The ten product names" in starmart("queries")[1]
    starmart("query", "top_products", data_root / "sf0.001", "--out", tmp_path / "best")
    assert spark.read.parquet(str(tmp_path / "best")).count() == 10


def test_step_reports_missing_required_option(starmart):
    with pytest.raises(SystemExit, match="extract needs --source"):
        starmart("shop", "extract")
