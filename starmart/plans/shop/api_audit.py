"""Data quality checks on a raw API extract: pagination completeness and required keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.json_text import parse_json_as
from starmart.operators.frames import create_literal_df
from starmart.operators.joins import lookup_join
from starmart.sources.pages import (
    LISTING_KEY,
    PAGE_KEY,
    PAGE_SIZE,
    successful_response_body,
    deduplicate_pages,
    outline_pages,
)
from starmart.storage.scratch import materialize

# Required JSON keys for each object type, by endpoint and by the object's path within a record.
# Only a product's brand is optional.
REQUIRED_KEYS = {
    ("products", ""): ("id", "title", "category", "price", "rating", "stock"),
    ("users", ""): ("id", "firstName", "lastName", "age", "gender", "address"),
    ("users", "address."): ("city", "state", "country"),
    ("carts", ""): ("id", "userId", "products"),
    ("carts", "products."): ("id", "quantity", "price", "total", "discountedTotal"),
}


def audit_listings(responses: DataFrame) -> DataFrame:
    """Reconcile each listing's declared total with the pages and records received.

    A listing ``is_complete`` if no page up to its maximum declared total is missing and the
    deduplicated pages contain exactly that many records.
    """
    pages = materialize(
        outline_pages(responses).withColumn("records", F.array_size("ids"))
    )
    deduplicated_pages = deduplicate_pages(pages)
    response_counts = pages.groupBy(*LISTING_KEY).agg(
        F.count("*").alias("responses"), F.count_if(~F.col("usable")).alias("unusable")
    )
    declared_totals = deduplicated_pages.groupBy(*LISTING_KEY).agg(
        F.max("total").alias("declared_total")
    )

    offset = F.col("page_skip")
    total = F.col("declared_total")
    is_expected_page = (
        (offset % PAGE_SIZE == 0)
        & (offset >= 0)
        & (offset < F.greatest(total, F.lit(1)))
    )
    page_sizes = deduplicated_pages.select(*PAGE_KEY, "records")
    received_counts = (
        lookup_join(page_sizes, declared_totals, LISTING_KEY, keys_like=pages)
        .groupBy(*LISTING_KEY, total)
        .agg(
            F.count_if(is_expected_page).alias("pages_found"),
            F.sum("records").alias("records"),
        )
    )
    record_ids = deduplicated_pages.select(*LISTING_KEY, F.explode("ids").alias("id"))
    distinct_id_counts = record_ids.groupBy(*LISTING_KEY).agg(
        F.count_distinct("id").alias("distinct_ids")
    )

    pages_expected = F.greatest(F.ceil(total / PAGE_SIZE), F.lit(1))
    pages_missing = pages_expected - F.col("pages_found")
    return (
        response_counts.join(received_counts, list(LISTING_KEY), "left")
        .join(distinct_id_counts, list(LISTING_KEY), "left")
        .fillna(0, ["pages_found", "records", "distinct_ids"])
        .select(
            *response_counts.columns,
            total,
            pages_expected.alias("pages_expected"),
            pages_missing.alias("pages_missing"),
            "records",
            "distinct_ids",
            ((pages_missing == 0) & F.col("records").eqNullSafe(total)).alias(
                "is_complete"
            ),
        )
    )


def check_required_keys(responses: DataFrame) -> DataFrame:
    """Count, per required key, the objects ``checked`` and those where it is ``absent`` or null.

    An absent key indicates schema drift in the API, whereas an ``explicit_null`` is only a missing
    value. Typed parsing returns null for both, so the keys are read as variants. Each page is
    reduced to its counts before deduplication.
    """
    pages = _with_object_arrays(responses)
    fields = []
    count_exprs = []
    for (endpoint, path), keys in REQUIRED_KEYS.items():
        for key in keys:
            count_exprs.append(
                F.array(*map(F.array_size, _key_presence_arrays(endpoint, path, key)))
            )
            fields.append((len(fields), endpoint, path + key))

    counts_by_page = pages.select(
        "page_id", *PAGE_KEY, "usable", F.array(*count_exprs).alias("counts")
    )
    metric_names = ("checked", "absent", "explicit_null")
    counts_by_field = (
        deduplicate_pages(counts_by_page)
        .select(F.posexplode("counts").alias("field", "counts"))
        .groupBy("field")
        .agg(
            *(
                F.sum(F.col("counts")[index]).alias(name)
                for index, name in enumerate(metric_names)
            )
        )
    )
    schema = "field int, endpoint string, field_path string"
    required_fields = create_literal_df(responses.sparkSession, fields, schema)
    return (
        required_fields.join(counts_by_field, "field", "left").drop("field").fillna(0)
    )


def _objects_column(endpoint: str, path: str = "") -> str:
    return f"{endpoint}_{path.rstrip('.')}"


def _key_presence_arrays(
    endpoint: str, path: str, key: str
) -> tuple[Column, Column, Column]:
    """Return three arrays, for objects where ``key`` is required, absent and explicitly null."""
    if (endpoint, f"{path}{key}.") not in REQUIRED_KEYS:
        values = F.col(_objects_column(endpoint, path))[key]
        return values, F.filter(values, F.isnull), F.filter(values, F.is_variant_null)
    records = F.col(f"{endpoint}_as_text")
    return (
        records,
        F.filter(records, lambda record: ~F.map_contains_key(record, key)),
        F.filter(
            records,
            lambda record: F.map_contains_key(record, key) & record[key].isNull(),
        ),
    )


def _with_object_arrays(responses: DataFrame) -> DataFrame:
    """Add a ``usable`` flag and one array column per object type, holding the page's objects.

    Only scalar values are read as variants, since variant parsing rejects objects with duplicate
    keys. To check whether a nested object is present, its record is also parsed as a string map.
    """

    def build_struct_type(endpoint: str, path: str = "", **nested_types: str) -> str:
        fields = (
            f"{key}: {nested_types.get(key, 'variant')}"
            for key in REQUIRED_KEYS[endpoint, path]
        )
        return f"struct<{', '.join(fields)}>"

    def parse_records(endpoint: str, record_type: str) -> Column:
        page = parse_json_as(
            successful_response_body(), f"struct<{endpoint}: array<{record_type}>>"
        )
        return F.when(F.col("endpoint") == endpoint, page[endpoint])

    record_types = {
        "products": build_struct_type("products"),
        "users": build_struct_type(
            "users", address=build_struct_type("users", "address.")
        ),
        "carts": build_struct_type(
            "carts", products=f"array<{build_struct_type('carts', 'products.')}>"
        ),
    }
    top_level_cols = {
        _objects_column(name): parse_records(name, record_type)
        for name, record_type in record_types.items()
    }
    string_map_cols = {
        f"{name}_as_text": parse_records(name, "map<string, string>")
        for name in ("users", "carts")
    }
    addresses = F.array_compact(F.col(_objects_column("users"))["address"])
    cart_lines = F.array_compact(F.col(_objects_column("carts"))["products"])
    return responses.withColumns(top_level_cols | string_map_cols).withColumns(
        {
            _objects_column("users", "address."): addresses,
            _objects_column("carts", "products."): F.flatten(cart_lines),
            "usable": F.coalesce(*map(F.array_size, top_level_cols)).isNotNull(),
        }
    )
