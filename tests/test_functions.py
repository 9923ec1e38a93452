from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import dates, json_text, money, text
from starmart.sources.calendar import generate_calendar, generate_covering_calendar


def column(df, expression):
    return [value for (value,) in df.select(expression).collect()]


def test_epoch_milliseconds_round_down_to_utc_date(table):
    df = table(
        "at bigint", (1704067200000,), (1704153599999,), (-1,), (None,), (2**63 - 1,)
    )
    expected = [date(2024, 1, 1), date(2024, 1, 1), date(1969, 12, 31), None, None]
    assert column(dates.with_day(df, "at"), "at") == expected


@pytest.mark.parametrize(
    ("stored_as", "value"),
    [
        ("date", "2024-02-29"),
        ("timestamp_ntz", "2024-02-29T01:00:00"),
        ("timestamp", "2024-02-29T01:00:00Z"),
    ],
)
def test_dates_and_timestamps_convert_to_utc_date(table, stored_as, value):
    df = dates.with_day(table(f"at {stored_as}", (value,)), "at")
    assert column(df, "at") == [date(2024, 2, 29)]
    assert column(df, dates.epoch_millis("at")) == [1709164800000]


def test_timestamp_literal_preserves_time_in_session_timezone_dst_gap(table):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 5)
    assert column(table("x int", (1,)), dates.timestamp(dst_gap_time)) == [dst_gap_time]
    assert dates.midnight(dst_gap_time) == datetime(2024, 3, 10)


def test_day_number_to_date_is_null_outside_years_1_to_9999(table):
    day_numbers = [
        1,
        60,
        367,
        0,
        -738884,
        -738885,
        2913174,
        2913175,
        2**40,
        -(2**63),
        None,
    ]
    df = table("n bigint", *((n,) for n in day_numbers))
    assert column(df, dates.day_number_to_date(date(2024, 1, 1), F.col("n"))) == [
        *(date(2024, 1, 1), date(2024, 2, 29), date(2025, 1, 1), date(2023, 12, 31)),
        *(date.min, None, date.max, None, None, None, None),
    ]


def test_calendar_has_date_keys_and_date_parts_for_full_year(spark):
    days = generate_calendar(spark).collect()
    assert len(days) == 366
    assert tuple(days[59]) == (20240229, date(2024, 2, 29), 29, 2, 2024, 1)
    assert tuple(days[-2]) == (20241230, date(2024, 12, 30), 30, 12, 2024, 4)
    assert column(generate_calendar(spark, date(2023, 3, 31), 2), "quarter") == [1, 2]


@pytest.mark.parametrize(
    ("millis", "days"),
    [([], 366), ([None, -1], 366), ([1735776000000, 253402300800000], 368)],
)
def test_calendar_extends_to_latest_plausible_date(table, millis, days):
    orders = table("order_date bigint", *((value,) for value in millis))
    assert generate_covering_calendar(orders, "order_date").count() == days


def test_exact_sum_preserves_decimal_precision(table):
    df = table("amount decimal(18,2)", ("0.10",), ("0.20",), (None,))
    assert column(df, money.exact_sum("amount")) == [Decimal("0.30")]


def test_discount_is_null_for_zero_total(table):
    df = table("net double, gross double", (75, 100), (0, 0), (5, 0), (None, 1))
    assert column(df, money.discount_pct("net", "gross")) == [25, None, None, None]


@pytest.mark.parametrize("parse", [json_text.parse_json_as, json_text.parse_leniently])
def test_only_valid_json_parses(table, parse):
    # Synthetic payloads, deliberately malformed.
    malformed = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1},{"a":2}',
        "{'a':1}",
        '{"a":1',
        "",
    ]
    malformed += ['{"a":1,"b":NaN}', '{"a":1,}', None]
    valid = [' {"a":1}\n', '{"a":1.0}', '{"b":{"a":2},"A":3,"a":1}', '{"a":1,"c":[]}']
    df = table("body string", *((body,) for body in malformed + valid))
    parsed = column(df, parse("body", "struct<a: bigint, c: double>"))
    assert parsed == [None] * len(malformed) + [(1, None)] * len(valid)


def test_variant_to_bigint_is_null_for_non_integer_values(table):
    df = table(
        "value string", ("250",), ("250.0",), ("2.5",), ('"250"',), ("true",), ("null",)
    )
    actual = column(df, json_text.variant_to_bigint(F.parse_json("value")))
    assert actual == [250, 250, None, None, None, None]


def test_normalizes_emails_and_phone_numbers(table):
    # Synthetic email addresses and phone numbers.
    emails = table("v string", (" Ann@X.example ",), (" Ö@x",), ("n/a",), (None,))
    assert column(emails, text.normalize_email("v")) == [
        "ann@x.example",
        " ö@x",
        None,
        None,
    ]
    phones = table(
        "v string", ("+9 (99) 12-34",), ("123456",), ("99 0000000",), ("١٢٣٤٥٦٧",)
    )
    assert column(phones, text.normalize_phone("v")) == ["9991234", None, None, None]


def test_normalize_name_ignores_case_whitespace_and_accents(table):
    df = table("v string", (" ZOË ",), ("Zoë",), ("O'Hara-Ł",), (" ",))
    assert column(df, text.normalize_name("v")) == ["zoe", "zoe", "oharał", None]


def test_deletion_variants_drop_each_character_once(table):
    df = table("v string", ("abc",))
    assert column(df, text.deletion_variants(F.col("v"))) == [["bc", "ac", "ab", "abc"]]
