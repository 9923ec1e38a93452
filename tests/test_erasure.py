"""Tests for erasing users from the data lake. All users and orders are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.plans.shop.erasure import (
    IncompleteErasureError,
    erase_users,
    read_erasure_log,
)
from starmart.storage.versioned import VersionedTable
from tests.builders import row_multiset, get_file_mtimes, values

DAY_1, DAY_2 = date(2024, 1, 1), date(2024, 1, 2)
USERS = "user_id bigint, first_name string"
ORDERS = "user_id bigint, total double"


def read_user_ids_on_disk(workspace):
    files = Path(workspace.lake.root.path).rglob("*.parquet")
    return {
        id_
        for file in files
        for id_ in pq.ParquetFile(file).read()["user_id"].to_pylist()
    }


@pytest.fixture
def requests(table):
    return table("user_id bigint", (1,), (1,), (None,), (404,))


def test_deletes_users_and_anonymizes_their_orders(
    table, workspace, requests, no_broadcast
):
    lake = workspace.lake
    staging = workspace.warehouse.staging
    lake.write_snapshot(
        "users", table(USERS, (1, "A"), (1, "A"), (2, "B"), (None, "C")), DAY_1
    )
    lake.write_snapshot("users", table(USERS, (2, "B")), DAY_2)
    lake.write_snapshot(
        "orders", table(ORDERS, (1, 5.0), (1, 5.0), (9, 1.0), (None, 2.0)), DAY_2
    )
    assert staging.link("orders", lake.latest_folder("orders")).count() == 4
    unaffected_mtimes = get_file_mtimes(lake.latest_folder("users"))

    erase_users(requests, workspace)
    assert row_multiset(lake.snapshot("users", DAY_1)) == {(2, "B"): 1, (None, "C"): 1}
    assert row_multiset(staging.table("orders")) == {
        (None, 5.0): 2,
        (9, 1.0): 1,
        (None, 2.0): 1,
    }
    assert read_user_ids_on_disk(workspace) == {2, 9, None}
    assert get_file_mtimes(lake.latest_folder("users")) == unaffected_mtimes

    mtimes_after_erasure = get_file_mtimes(lake.root)
    erase_users(requests, workspace)
    assert get_file_mtimes(lake.root) == mtimes_after_erasure
    assert row_multiset(read_erasure_log(workspace)) == {
        ("users", DAY_1, 2): 1,
        ("orders", DAY_2, 2): 1,
    }


def test_purges_superseded_versions_and_interrupted_writes(table, workspace, requests):
    lake = workspace.lake
    for user_id, day in [(1, DAY_1), (2, DAY_1), (2, DAY_2)]:
        lake.write_snapshot("users", table(USERS, (user_id, "A")), day)
    uncommitted_dir = lake.latest_folder("users") / "slot-1" / "_temporary"
    table(USERS, (1, "A")).write.parquet(uncommitted_dir.path)
    erase_users(requests, workspace)
    assert read_user_ids_on_disk(workspace) == {2}
    assert values(lake.history("users"), "user_id") == [2, 2]


def test_retry_completes_failed_erasure_and_logs_it_once(
    table, workspace, requests, monkeypatch
):
    def raise_connection_error(_table):
        raise ConnectionError

    workspace.lake.write_snapshot("users", table(USERS, (1, "A")), DAY_1)
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(VersionedTable, "supersede_all", raise_connection_error)
        erase_users(requests, workspace)
    assert workspace.lake.latest("users").isEmpty()
    assert read_user_ids_on_disk(workspace) == {1}
    erase_users(requests, workspace)
    assert read_user_ids_on_disk(workspace) == set()
    assert row_multiset(read_erasure_log(workspace)) == {("users", DAY_1, 1): 1}


def test_externally_written_files_are_reported_but_not_deleted(
    table, workspace, requests
):
    partition_dir = workspace.lake.root / "users" / f"snapshot_date={DAY_1}"
    table(USERS, (1, "A"), (2, "B")).write.parquet(partition_dir.path)
    with pytest.raises(IncompleteErasureError, match=partition_dir.path):
        erase_users(requests, workspace)
    assert values(workspace.lake.latest("users"), "user_id") == [2]
    assert read_user_ids_on_disk(workspace) == {1, 2}
