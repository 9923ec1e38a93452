from datetime import date

import pytest

from starmart.plans.shop.refresh import refresh_shop
from starmart.sources.tables import DataFolder
from tests.builders import fail_on_read, reopen_with_fresh_catalog

DAY = date(2025, 1, 4)


def test_failed_layer_raises_all_errors_and_skips_downstream_layers(
    spark, data_root, workspace
):
    source = DataFolder(spark, str(data_root / "sf0.001"))
    initial_tables = {
        table: source.shop(table) for table in ("products", "users", "orders")
    }
    empty_tables = {table: df.filter("false") for table, df in initial_tables.items()}
    initial_user_count = initial_tables["users"].count()

    def count_users_by_layer():
        warehouse = reopen_with_fresh_catalog(workspace.warehouse)
        warehouse_tables = warehouse.staging.table("users"), warehouse.models.table(
            "dim_users"
        )
        return [
            df.count() for df in (workspace.lake.latest("users"), *warehouse_tables)
        ]

    refresh_shop(initial_tables, DAY, workspace)
    with pytest.raises(
        ExceptionGroup, match="lake layer keeps its old products, orders"
    ) as exc_info:
        refresh_shop(
            empty_tables
            | {t: fail_on_read(initial_tables[t]) for t in ("products", "orders")},
            DAY,
            workspace,
        )
    assert len(exc_info.value.exceptions) == 2
    assert workspace.lake.latest("orders").count() == initial_tables["orders"].count()
    assert count_users_by_layer() == [0, initial_user_count, initial_user_count]
    refresh_shop(empty_tables, DAY, workspace)
    assert count_users_by_layer() == [0, 0, 0]
