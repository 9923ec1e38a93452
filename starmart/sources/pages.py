"""Parse raw responses from the shop's REST API into pages of records.

A response is *usable* if its status is 200 and its body is valid JSON with an array under the
endpoint's name. If an offset has multiple responses, the latest usable one is kept.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.json_text import (
    parse_json_as,
    parse_leniently,
    variant_to_bigint,
)
from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize

PAGE_SIZE = 100
HTTP_OK = 200
LISTING_KEY = ("endpoint", "store_id")
PAGE_KEY = (*LISTING_KEY, "page_skip")

RESPONSE_COLUMNS = (
    "page_id bigint, endpoint string, store_id bigint, page_skip bigint, "
    "fetched_at timestamp_ntz, http_status int, body string"
)

# Read schema for each endpoint's records, using the API's field names.
RECORD_TYPES = {
    "products": """struct<
        id: bigint, title: string, category: string, price: double, brand: string,
        rating: double, stock: bigint>""",
    "users": """struct<
        id: bigint, firstName: string, lastName: string, age: bigint, gender: string,
        address: struct<city: string, state: string, country: string>>""",
    "carts": """struct<
        id: bigint, userId: bigint,
        products: array<struct<
            id: bigint, quantity: bigint, price: double, total: double,
            discountedTotal: double>>>""",
}


def successful_response_body() -> Column:
    """Return the response body if the status is 200, otherwise null."""
    return F.when(F.col("http_status") == HTTP_OK, F.col("body"))


def parse_pages(
    responses: DataFrame,
    endpoints: Sequence[str] = tuple(RECORD_TYPES),
    rate_others: bool = True,
) -> DataFrame:
    """Add a ``usable`` flag and a column of parsed records named after each of ``endpoints``.

    Responses from other endpoints are only validated, or marked unusable if ``rate_others`` is
    false. The raw ``body`` is retained only for unusable responses.
    """

    def parse_records(endpoint: str) -> Column:
        page_schema = f"struct<{endpoint}: array<{RECORD_TYPES[endpoint]}>>"
        page = parse_json_as(successful_response_body(), page_schema)
        return F.when(F.col("endpoint") == endpoint, page[endpoint])

    has_records = F.coalesce(
        *(F.array_size(endpoint) for endpoint in endpoints)
    ).isNotNull()
    usable = F.when(F.col("endpoint").isin(*endpoints), has_records)
    for other in (
        name for name in RECORD_TYPES if name not in endpoints and rate_others
    ):
        usable = usable.when(
            F.col("endpoint") == other, parse_records(other).isNotNull()
        )
    usable = usable.otherwise(
        _parse_endpoint_array("variant").isNotNull() if rate_others else False
    )
    parsed_df = responses.withColumns(
        {endpoint: parse_records(endpoint) for endpoint in endpoints}
    )
    flagged_df = parsed_df.withColumn("usable", usable)
    return flagged_df.withColumn("body", F.when(~F.col("usable"), F.col("body")))


def outline_pages(responses: DataFrame) -> DataFrame:
    """Extract ``usable``, the reported ``total`` and record ``ids`` for any endpoint's pages."""
    record_schema = "struct<id: bigint>"
    endpoint = F.col("endpoint")
    page = F.col("page")
    array_fields = ", ".join(f"{name}: array<{record_schema}>" for name in RECORD_TYPES)
    page_schema = f"struct<total: variant, {array_fields}>"
    records = F.when(
        ~endpoint.isin(*RECORD_TYPES), _parse_endpoint_array(record_schema)
    )
    for name in RECORD_TYPES:
        records = records.when(endpoint == name, page[name])
    parsed_df = responses.withColumn(
        "page", parse_json_as(successful_response_body(), page_schema)
    )
    usable = F.col("ids").isNotNull().alias("usable")
    total = F.when(usable, variant_to_bigint(page["total"])).alias("total")
    with_ids_df = parsed_df.withColumn("ids", records["id"])
    return with_ids_df.select("page_id", *PAGE_KEY, usable, total, "ids")


def _parse_endpoint_array(element_type: str) -> Column:
    """Extract the endpoint's array via variant parsing, which is slower but works for any name."""
    json_path = F.concat(F.lit('$["'), "endpoint", F.lit('"]'))
    document = parse_leniently(successful_response_body(), "variant")
    return F.try_variant_get(document, json_path, f"array<{element_type}>")


def deduplicate_pages(pages_df: DataFrame) -> DataFrame:
    """Return the latest usable page for each listing and offset.

    Each task keeps only its top-ranked page per offset before the shuffle. Unusable pages rank last
    and are dropped afterwards, since an earlier filter would parse every body a second time.
    """
    window = Window.partitionBy(*PAGE_KEY).orderBy(F.desc("usable"), F.desc("page_id"))
    ranked_df = pages_df.withColumn("attempt", F.row_number().over(window))
    return ranked_df.filter((F.col("attempt") == 1) & F.col("usable")).drop(
        "attempt", "usable"
    )


def unusable_responses(pages_df: DataFrame) -> DataFrame:
    """Return the raw responses to quarantine, each with a rejection ``reason``."""
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "error_status")
        .otherwise("bad_body")
    )
    columns = ["page_id", *PAGE_KEY, "fetched_at", "http_status", "body"]
    return pages_df.filter(~F.col("usable")).select(*columns, reason.alias("reason"))


class ListingScan(NamedTuple):
    records: DataFrame
    failures: DataFrame


def scan_listings(responses: DataFrame) -> ListingScan:
    """Read every listing from offset 0 to the first page that reaches its own reported total.

    ``records`` contains each record's position and id. A listing with a missing page yields no
    records, so partial data is not mistaken for a full extract. It is reported in ``failures``
    with the first missing offset.

    Offsets are not scanned sequentially. Each page generates the next expected offset, and a
    listing ends at the lowest offset whose page is either final or expected but missing.
    """
    pages_df = materialize(outline_pages(responses))
    offset = F.col("page_skip")
    is_valid = F.col("total").isNotNull() & (offset >= 0) & (offset % PAGE_SIZE == 0)
    valid_df = deduplicate_pages(pages_df.withColumn("usable", is_valid))

    is_final = (offset >= F.col("total") - PAGE_SIZE).alias("is_final")
    expected_df = pages_df.select(
        *LISTING_KEY, F.lit(0).alias("page_skip")
    ).unionByName(
        valid_df.select(*LISTING_KEY, (offset + PAGE_SIZE).alias("page_skip"))
    )
    bounds_df = (
        valid_df.select(*PAGE_KEY, is_final)
        .unionByName(expected_df, allowMissingColumns=True)
        .groupBy(*PAGE_KEY)
        .agg(F.max("is_final").alias("is_final"))
        .filter(F.col("is_final").isNull() | F.col("is_final"))
        .groupBy(*LISTING_KEY)
        .agg(
            F.min(offset).alias("stop"),
            F.min_by("is_final", offset).alias("is_complete"),
        )
    )
    bounds_df = materialize(bounds_df)

    complete_df = lookup_join(
        valid_df,
        bounds_df.filter("is_complete"),
        LISTING_KEY,
        "inner",
        keys_like=pages_df,
    )
    records_df = complete_df.filter(offset <= F.col("stop")).select(
        *PAGE_KEY, F.posexplode("ids").alias("page_position", "record_id")
    )
    failed_df = bounds_df.filter(F.col("is_complete").isNull())
    return ListingScan(
        records_df.withColumn("page_position", F.col("page_position").cast("long")),
        failed_df.select(*LISTING_KEY, F.col("stop").alias("unanswered_skip")),
    )
