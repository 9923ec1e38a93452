"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect this, the input is
wrapped in an array and followed by a sentinel. The sentinel is the second and last element only if
the input is exactly one JSON value. Its key is randomly generated, so the input cannot spoof it.
"""

import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def _wrap_with_sentinel(text: Column | str) -> Column:
    return F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )


def parse_leniently(text: Column | str, schema: str) -> Column:
    """Parse JSON as ``schema``, nulling fields with mismatched types; null if malformed."""

    def unwrap(parsed: Column) -> Column:
        has_sentinel = F.try_variant_get(
            parsed, f"$.{_SENTINEL_KEY}[1].{_SENTINEL_KEY}", "boolean"
        )
        return F.when(
            has_sentinel, F.try_variant_get(parsed, f"$.{_SENTINEL_KEY}[0]", schema)
        )

    # Binding the result in a lambda ensures a single parse, regardless of optimizer rewrites.
    return F.transform(F.array(F.try_parse_json(_wrap_with_sentinel(text))), unwrap)[0]


def parse_json_as(text: Column | str, schema: str) -> Column:
    """Parse a JSON struct like ``parse_leniently``, but twice as fast when field types match.

    The fast path also accepts duplicate keys and keeps the last value. Integers are first parsed as
    decimals because Spark rejects ``5.0`` for an integer field.
    """
    element_schema = (
        re.sub(r"\bbigint\b", "decimal(21,2)", schema[:-1])
        + f", {_SENTINEL_KEY}: boolean>"
    )
    wrapper_schema = (
        f"struct<{_SENTINEL_KEY}: array<{element_schema}>, rejected: string>"
    )

    def unwrap(parsed: Column) -> Column:
        value, sentinel = (F.get(parsed[_SENTINEL_KEY], index) for index in range(2))
        is_valid = sentinel[_SENTINEL_KEY] & parsed["rejected"].isNull()
        return F.when(is_valid, value.dropFields(_SENTINEL_KEY).try_cast(schema))

    fast_path = F.transform(
        F.array(
            F.from_json(_wrap_with_sentinel(text), wrapper_schema, _STRICT_JSON_OPTIONS)
        ),
        unwrap,
    )[0]
    return F.coalesce(fast_path, parse_leniently(text, schema))


def variant_to_bigint(value: Column) -> Column:
    """Cast a variant to bigint; null if it is non-numeric or has a fractional part."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    as_bigint = F.try_variant_get(value, "$", "bigint")
    return F.when(
        is_number & (as_bigint == F.try_variant_get(value, "$", "double")), as_bigint
    )
