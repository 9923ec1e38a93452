"""Tests for parsing, paginating and auditing raw shop API responses."""

import json
import random
from datetime import date

import pytest

from starmart.plans.shop import extract
from starmart.plans.shop.api_audit import audit_listings, check_required_keys
from starmart.sources.addresses import open_pages
from starmart.sources.pages import (
    deduplicate_pages,
    outline_pages,
    parse_pages,
    scan_listings,
    unusable_responses,
)
from starmart.sources.rest import HttpFetcher, LivePages
from starmart.storage.files import MissingDataError
from tests.builders import row_multiset, page, make_response, responses, values


def records(start_id, count):
    return [{"id": record_id} for record_id in range(start_id, start_id + count)]


def make_counted_pages(spark, *rows):
    return deduplicate_pages(parse_pages(responses(spark, *rows)))


def test_keeps_latest_usable_response_and_rejects_unusable_ones(spark):
    # The malformed bodies are synthetic test data.
    rows = [
        page(1, "products", records(1, 1)),
        page(2, "products", records(2, 1)),
        make_response(3, "products", '{"products":[{"id":3}]}', status=500),
        make_response(4, "products", '{"products":[{"id":4},{"id"'),
        make_response(5, "products", '{"users":[],"products":{"id":5}}'),
        make_response(6, "products", None, status=None),
        page(7, "products", records(7, 1), store=2),
        page(8, "reviews", []),
        make_response(9, "reviews", '{"products":[]}'),
    ]
    assert values(
        extract.parse_products(make_counted_pages(spark, *rows)), "product_id"
    ) == [2, 7]
    rejected = unusable_responses(parse_pages(responses(spark, *rows)))
    assert {row.page_id: (row.reason, row.body) for row in rejected.collect()} == {
        3: ("error_status", rows[2][-1]),
        4: ("bad_body", rows[3][-1]),
        5: ("bad_body", rows[4][-1]),
        6: ("no_answer", None),
        9: ("bad_body", rows[8][-1]),
    }


@pytest.mark.parametrize("parse", [parse_pages, outline_pages])
def test_usable_flag_matches_strict_json_parser_on_fuzzed_bodies(spark, parse):
    # Fuzz a synthetic body by truncating it at every position and applying random mutations.
    body = '{"carts":[{"id":12,"products":[{"total":-1.5e1}],"x":["a\\n",true]}],"total":null}'
    rng = random.Random(6)
    bodies = [body[:length] for length in range(len(body) + 1)]
    for _ in range(3000):
        pos = rng.randint(0, len(body))
        char = rng.choice([*"{}[]\",:.0e-\\ \n/'", ""])
        bodies.append(body[:pos] + char + body[pos + rng.randint(0, 1) :])

    def is_usable(text):
        try:
            return isinstance(json.loads(text)["carts"], list)
        except (ValueError, KeyError):
            return False

    raw_df = responses(
        spark, *(make_response(n, "carts", text) for n, text in enumerate(bodies))
    )
    actual = dict(parse(raw_df).select("page_id", "usable").collect())
    assert [text for n, text in enumerate(bodies) if actual[n] != is_usable(text)] == []


def test_all_readers_agree_on_json_edge_cases(spark):
    # Synthetic bodies. Only the first two are valid JSON.
    bodies = [
        ("products", '{"products":[{"id":1,"stock":5.0,"tag":1,"tag":2}],"total":1}'),
        (
            "users",
            '{"users":[{"id":2.0,"address":{"city":"A","x":1,"x":2}}],"total":1}',
        ),
        ("products", '{"products":[{"id":3}],"total":1}],"x":[1'),
        ("products", '{"products":[{"id":4}],"total":1},{}]}'),
    ]
    raw_df = responses(
        spark, *(make_response(n, *body, store=n) for n, body in enumerate(bodies))
    )
    pages = deduplicate_pages(parse_pages(raw_df))
    assert row_multiset(
        extract.parse_products(pages).select("product_id", "stock")
    ) == row_multiset([(1, 5)])
    assert row_multiset(
        extract.parse_users(pages).select("user_id", "city")
    ) == row_multiset([(2, "A")])
    assert values(parse_pages(raw_df, ["carts"]).filter("usable"), "page_id") == [0, 1]
    assert values(scan_listings(raw_df).records, "record_id") == [1, 2]
    assert values(audit_listings(raw_df).filter("is_complete"), "store_id") == [0, 1]
    key_counts = {
        tuple(row[:2]): row[2:] for row in check_required_keys(raw_df).collect()
    }
    assert key_counts["products", "id"] == key_counts["users", "address"] == (1, 0, 0)
    assert key_counts["users", "address.city"] == (1, 0, 0)


def test_parse_products_preserves_text_and_coerces_numeric_types(spark):
    title = ' "Café" \\ \U0001f600'
    product = {
        "stock": 5.0,
        "id": 2**53 + 1,
        "title": title,
        "category": "",
        "price": 7,
        "x": [1],
    }
    actual = extract.parse_products(
        make_counted_pages(spark, page(1, "products", [product, {}, {}]))
    )
    assert row_multiset(actual) == {
        (2**53 + 1, title, "", 7.0, None, None, 5): 1,
        (None,) * 7: 2,
    }


def test_parse_users_reads_only_top_level_address(spark):
    users = [
        {"id": 1, "firstName": "A", "address": {"city": "X", "country": "Z"}},
        {"address": None, "employer": {"id": 5, "address": {"city": "Y"}}},
    ]
    assert row_multiset(
        extract.parse_users(make_counted_pages(spark, page(1, "users", users)))
    ) == row_multiset([(1, "A", None, None, None, "X", None, "Z"), (None,) * 8])


def test_parse_orders_explodes_carts_into_dated_lines_with_source_totals(spark):
    line_item = {
        "id": 3,
        "quantity": 2,
        "price": 5,
        "total": 99,
        "discountedTotal": 1.5,
    }
    carts = [
        {"id": 60, "userId": 1, "products": [line_item, line_item]},
        {"products": [{}]},
        *({"id": 2, "products": []}, {"id": 3, "products": None}, {"id": 4}),
    ]
    order_lines = extract.parse_orders(
        make_counted_pages(spark, page(1, "carts", carts))
    )
    assert row_multiset(order_lines) == {
        (60, 1, 3, date(2024, 2, 29), 2, 5, 99, 1.5): 2,
        (None,) * 8: 1,
    }


def test_scan_stops_at_first_page_reaching_its_reported_total(spark):
    totals = dict(
        enumerate([[0], [100], [101] * 2, [250] * 3, [900, 150], [101, 300, 300]])
    )
    rows = [
        page(
            store * 10 + page_index,
            "users",
            [{}],
            skip=page_index * 100,
            total=total,
            store=store,
        )
        for store, reported_totals in totals.items()
        for page_index, total in enumerate([*reported_totals, 999])
    ]
    scan = scan_listings(responses(spark, *rows))
    assert row_multiset(scan.records.select("store_id")) == {
        (s,): len(t) for s, t in totals.items()
    }
    assert scan.failures.isEmpty()


def test_missing_page_fails_entire_listing(spark):
    rows = [
        page(1, "users", records(1, 2), total=400),
        page(2, "users", records(1, 2), total=400, skip=300),
        page(3, "users", records(1, 2), total=400, skip=150),
        make_response(4, "users", None, status=None, store=2),
        make_response(5, "users", '{"users":[{"id":1}],"total":"1"}', store=3),
        page(6, "users", [{"id": 4}, {}, {"id": 4}], store=4),
        make_response(7, "users", '{"users":[]}', store=4),
    ]
    scan = scan_listings(responses(spark, *rows))
    assert row_multiset(scan.failures) == row_multiset(
        [("users", 1, 100), ("users", 2, 0), ("users", 3, 0)]
    )
    assert row_multiset(scan.records) == row_multiset(
        [("users", 4, 0, i, id_) for i, id_ in enumerate([4, None, 4])]
    )


def test_audit_distinguishes_complete_from_incomplete_listings(spark):
    rows = [
        page(1, "users", records(1, 100), total=101),
        page(2, "users", records(100, 1), total=101, skip=100),
        page(3, "users", [], total=101, skip=200),
        page(4, "users", [{}], total=250, skip=200, store=2),
        make_response(5, "users", "", store=3),
        page(6, "users", [], store=4),
        page(7, "reviews", records(1, 2), store=5),
        make_response(8, "users", '{"users":[{"id":1,"id":2}],"total":1}', store=6),
        make_response(
            9, "users", '{"users":[{"id":1}],"total":1,"carts":"other"}', store=7
        ),
    ]
    assert row_multiset(
        audit_listings(responses(spark, *rows)).drop("endpoint")
    ) == row_multiset(
        [
            (1, 3, 0, 101, 2, 0, 101, 100, True),
            (2, 1, 0, 250, 3, 2, 1, 0, False),
            (3, 1, 1, None, 1, 1, 0, 0, False),
            (4, 1, 0, 0, 1, 0, 0, 0, True),
            (5, 1, 0, 2, 1, 0, 2, 2, True),
            (6, 1, 0, 1, 1, 0, 1, 1, True),
            (7, 1, 0, 1, 1, 0, 1, 1, True),
        ]
    )


def test_required_key_check_distinguishes_missing_keys_from_nulls(spark):
    users = [
        {"id": None, "address": {"city": None, "State": "x"}},
        {"address": None},
        {"ID": 1},
    ]
    carts = [
        {"total": 1, "products": [{"total": None}, {"id": 1}]},
        {"id": 1, "products": None},
    ]
    report = check_required_keys(
        responses(spark, page(1, "users", users), page(2, "carts", carts))
    )
    counts = {
        (endpoint, path): tuple(metrics)
        for endpoint, path, *metrics in report.collect()
    }
    assert len(counts) == 23
    assert counts["products", "id"] == (0, 0, 0)
    assert counts["users", "id"] == (3, 2, 1)
    assert counts["users", "address"] == (3, 1, 1)
    assert counts["users", "address.city"] == (1, 0, 1)
    assert counts["users", "address.state"] == (1, 1, 0)
    assert counts["carts", "id"] == (2, 1, 0)
    assert counts["carts", "products.total"] == (2, 1, 1)


def test_live_pagination_fetches_each_page_once_and_handles_growing_total(
    spark, tmp_path
):
    totals_by_store = {
        1: {0: 250, 100: 250, 200: 320, 300: 320},
        2: {0: 0},
        3: {0: 201, 200: 201},
    }
    for store, totals in totals_by_store.items():
        for skip, total in totals.items():
            body = {"users": records(skip, min(100, total - skip)), "total": total}
            (tmp_path / f"users-{store}-{skip}.json").write_text(json.dumps(body))
    fetch = HttpFetcher(
        tmp_path.as_uri() + "/{endpoint}-{store_id}-{skip}.json", retries=0
    )
    options = {"store_ids": [1, 2, 3], "endpoints": ["users"], "connections": 4}
    with pytest.raises(
        MissingDataError, match="users of store 3 has no page at offset 100"
    ):
        LivePages(spark, fetch, **options).responses()
    fetched = LivePages(spark, fetch, **options, allow_gaps=True).responses()

    (tmp_path / "users-1-0.json").write_text("changed after the fetch")
    expected_requests = [
        (1, 0),
        (1, 100),
        (1, 200),
        (1, 300),
        (2, 0),
        (3, 0),
        (3, 100),
        (3, 200),
    ]
    assert row_multiset(fetched.select("store_id", "page_skip")) == row_multiset(
        expected_requests
    )
    assert len(set(values(fetched, "page_id"))) == len(expected_requests)
    scan = scan_listings(fetched)
    assert values(scan.records, "record_id") == list(range(320))
    assert row_multiset(scan.failures) == row_multiset([("users", 3, 100)])


@pytest.mark.parametrize(
    ("statuses", "requests"),
    [([None, 429, 503, 200], 4), ([404, 200], 1), ([500] * 9, 4)],
)
def test_fetcher_retries_only_transient_failures(monkeypatch, statuses, requests):
    urls = []

    def fake_get(_fetcher, url):
        urls.append(url)
        return statuses[len(urls) - 1], ""

    monkeypatch.setattr(HttpFetcher, "_get", fake_get)
    url = "https://shop.example/{endpoint}?limit={limit}&skip={skip}"
    fetch = HttpFetcher(url, backoff_seconds=0)
    assert fetch("carts", 1, 200) == (statuses[requests - 1], "")
    assert urls == ["https://shop.example/carts?limit=100&skip=200"] * requests


@pytest.mark.parametrize(
    "address", ["warehouse", "https://shop.example", "jdbc:derby:memory:x"]
)
def test_open_pages_rejects_unknown_source(spark, address):
    with pytest.raises(ValueError, match="unknown source"):
        open_pages(spark, address)
