"""Schema evolution rules that leave existing data files unchanged.

Columns are matched by name, ignoring case and order. The only type changes allowed are widenings
that the Parquet reader applies at scan time, so stored rows never need to be rewritten.
"""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

ADDED = "added"
DROPPED = "dropped"
WIDENED = "widened"

# Single-step type promotions supported by the Parquet reader.
_TYPE_PROMOTIONS = {
    ByteType(): [ShortType()],
    ShortType(): [IntegerType()],
    IntegerType(): [LongType(), DoubleType(), DecimalType(10, 0)],
    LongType(): [DecimalType(20, 0)],
    FloatType(): [DoubleType()],
    DateType(): [TimestampNTZType()],
}


class SchemaChangeError(ValueError):
    """Raised when a source schema change cannot be applied to its table without data loss."""


class ColumnChange(NamedTuple):
    """A column that was added, dropped or widened, with its SQL types before and after."""

    column_name: str
    change: str
    old_type: str | None
    new_type: str | None


def can_represent(target: DataType, source: DataType) -> bool:
    """Return whether stored values of type ``source`` can be read losslessly as ``target``."""
    if isinstance(target, DecimalType) and isinstance(source, DecimalType):
        return target.precision - source.precision >= target.scale - source.scale >= 0
    return target == source or any(
        can_represent(target, promoted) for promoted in _TYPE_PROMOTIONS.get(source, ())
    )


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas using each column's widest type and its first-seen case and position."""
    fields = {}
    for schema in schemas:
        for key, field in _fields_by_name(schema).items():
            existing = fields.setdefault(key, field)
            if not can_represent(existing.dataType, field.dataType):
                _require_compatible_type(existing, field)
                fields[key] = StructField(existing.name, field.dataType)
    return StructType(list(fields.values()))


def is_schema_compatible(table_schema: StructType, batch_schema: StructType) -> bool:
    """Return whether every shared column has the same or a wider type in the batch."""
    existing = _fields_by_name(table_schema)
    incoming = _fields_by_name(batch_schema)
    shared = existing.keys() & incoming.keys()
    return all(
        can_represent(incoming[key].dataType, existing[key].dataType) for key in shared
    )


def require_compatible_schema(
    table_schema: StructType, batch_schema: StructType
) -> None:
    """Raise unless every shared column has the same or a wider type in the batch."""
    incoming = _fields_by_name(batch_schema)
    for key, field in _fields_by_name(table_schema).items():
        _require_compatible_type(field, incoming.get(key, field))


def diff_schemas(
    table_schema: StructType,
    batch_schema: StructType,
    dropped_columns: Collection[str] = (),
) -> list[ColumnChange]:
    """List the column changes from ``table_schema`` to ``batch_schema``.

    ``dropped_columns`` names previously dropped columns, which count as added if they reappear. A
    narrower or incompatible type raises ``SchemaChangeError``.
    """
    require_compatible_schema(table_schema, batch_schema)
    existing = _fields_by_name(table_schema)
    incoming = _fields_by_name(batch_schema)
    changes = []
    for key, field in (incoming | existing).items():
        old = existing.get(key) if field.name not in dropped_columns else None
        new = incoming.get(key)
        old_type, new_type = (f and f.dataType.simpleString() for f in (old, new))
        if old_type != new_type:
            change = WIDENED if old and new else ADDED if new else DROPPED
            changes.append(ColumnChange(field.name, change, old_type, new_type))
    return changes


def find_missing_columns(
    table_schema: StructType, batch_schema: StructType
) -> list[str]:
    """Return the names of table columns that are missing from the batch."""
    incoming = _fields_by_name(batch_schema)
    return [
        f.name
        for key, f in _fields_by_name(table_schema).items()
        if key not in incoming
    ]


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    fields = {field.name.lower(): field for field in schema.toNullable()}
    if len(fields) < len(schema):
        raise SchemaChangeError(f"some of the columns {schema.names} share a name")
    return fields


def _require_compatible_type(old: StructField, new: StructField) -> None:
    if not can_represent(new.dataType, old.dataType):
        old_type = old.dataType.simpleString()
        new_type = new.dataType.simpleString()
        raise SchemaChangeError(
            f"{old.name} cannot go from {old_type} to {new_type} without loss"
        )
