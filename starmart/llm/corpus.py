"""Shared helpers for corpus operators: document keys, temporary column names and bounded sampling.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Both are nullable, ids may
be duplicated, and additional columns are allowed.
"""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.operators.joins import lookup_join

# Space, tab, line feed, vertical tab, form feed and carriage return, as a regular expression.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Oversampling ratio for the approximate filter that runs before the exact sample limit.
OVERSAMPLING_FACTOR = 1.25
_SAMPLE_HASH_RANGE = 2**52


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def document_key(content_hash: Column | None = None) -> Column:
    """Build a join key struct of ``doc_id`` and ``hash`` (``content_hash``, or the text's hash).

    The key distinguishes documents with duplicate ids and is never null, so joins drop no rows.
    Its type matches the type read back from storage, as a cast in the join would add a shuffle.
    """
    hash_col = F.xxhash64("text") if content_hash is None else content_hash
    return F.struct("doc_id", hash_col).cast("struct<doc_id: long, hash: long>")


def join_document_values(
    docs: DataFrame, values_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` to ``docs`` from a lookup table of (``document_key``, value) rows.

    Unmatched documents get null. Duplicates of a document are spread across tasks to avoid skew.
    """
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("document"))
    joined_df = lookup_join(keyed_df, values_df.toDF("key", "value"), "key")
    return joined_df.select("document.*", F.col("value").alias(output_col))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, regardless of their data types."""
    values = [
        column if isinstance(field.dataType, StringType) else F.to_json(F.array(column))
        for field, column in zip(df.schema, map(column_named, df.columns))
    ]
    return F.xxhash64(*values, *(value.isNull() for value in values))


def first_rows(
    df: DataFrame, key: str, order_by: Column | str, limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key. Each task applies the limit before the shuffle."""
    rank_col = unused_column_name(df, "place")
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= limit).drop(rank_col)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` for each element inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def bounded_sample(
    df: DataFrame, key: str, limit: int, by: str | None = None, max_strata: int = 1
) -> DataFrame:
    """Sample up to ``limit`` rows with distinct ``key``, overall or per non-null value of ``by``.

    Rows are selected by a hash of the key, so the sample is independent of row order and
    partitioning, and only roughly the requested number of rows is shuffled. Raises ``ValueError``
    if ``by`` has more than ``max_strata`` distinct values.
    """
    stratum = F.col(by) if by else F.lit("")
    sample_hash = F.pmod(F.xxhash64(key), _SAMPLE_HASH_RANGE)
    strata = df.filter(stratum.isNotNull()).groupBy(stratum)
    counts = strata.agg(F.approx_count_distinct(key)).take(max_strata + 1)
    if len(counts) > max_strata:
        raise ValueError(f"{by} has more than {max_strata} values")
    fractions = [(name, OVERSAMPLING_FACTOR * limit / max(n, 1)) for name, n in counts]
    if not fractions:
        return df.limit(0)
    fraction = F.create_map(*map(F.lit, chain.from_iterable(fractions)))[stratum]
    sampled_df = df.filter(sample_hash / _SAMPLE_HASH_RANGE < fraction).dropDuplicates(
        [key, by] if by else [key]
    )
    return (
        first_rows(sampled_df, by, sample_hash, limit)
        if by
        else sampled_df.orderBy(sample_hash).limit(limit)
    )
