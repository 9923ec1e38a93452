"""Remove boilerplate lines shared by many documents, such as menus, footers and licences.

Only 128-bit line hashes are sorted, and the result is a small bitmap for each document with lines
to drop. Bitmaps can be stored and applied the next time the texts are rewritten.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starmart.llm.corpus import (
    evaluate_once,
    document_key,
    unused_column_name,
    join_document_values,
)
from starmart.llm.workers import iter_arrow_rows, ship_library
from starmart.storage.scratch import materialize

_LINE_HASH_COLUMNS = ["high", "low"]
_DOCUMENT_KEY_COLUMNS = ["no_id", "id", "text_hash"]
_OCCURRENCES_SCHEMA = "no_id boolean, id long, text_hash long, n_lines int, position int, high long, low long"


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return the ``key`` and a bitmap of lines to ``keep`` for each document with lines to drop.

    The bitmap is run-length encoded as an array of the ``start`` and ``length`` of each run of ones.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and
    lowercasing A to Z. A normalized line with at least ``min_length`` code points that occurs in at
    least ``min_documents`` documents is dropped everywhere. With ``keep_first``, its first
    occurrence by ``doc_id`` (nulls last) and position is kept. Rows with the same id and text count
    as one document. A null or empty text is one empty line, and long texts are not truncated. Other
    columns are ignored.

    Occurrences are range-partitioned by line hash and document, so a very frequent line is spread
    over many tasks instead of causing skew. Each task resolves the hashes fully contained in its
    partition, and defers only the first few documents of its two boundary hashes to a second pass.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").isNull().alias("no_id"),
        F.zeroifnull("doc_id").cast("long").alias("id"),
        document_key()["hash"].alias("text_hash"),
        F.col("text").cast("binary"),
    )
    occurrences = materialize(
        texts.mapInArrow(partial(_hash_lines, min_length), _OCCURRENCES_SCHEMA)
    )
    partitioned = occurrences.repartitionByRange(
        *_LINE_HASH_COLUMNS, *_DOCUMENT_KEY_COLUMNS
    )
    ordered = partitioned.sortWithinPartitions(
        *_LINE_HASH_COLUMNS, *_DOCUMENT_KEY_COLUMNS, "position"
    )
    scan_partition = partial(_scan_sorted_partition, min_documents, keep_first)
    candidates = materialize(
        ordered.mapInArrow(scan_partition, f"{_OCCURRENCES_SCHEMA}, settled boolean")
    )

    boundary_drops = _resolve_partition_boundaries(
        candidates.filter(~F.col("settled")), min_documents, keep_first
    )
    dropped = candidates.filter("settled").unionByName(boundary_drops)
    drops_by_doc = dropped.groupBy(*_DOCUMENT_KEY_COLUMNS, "n_lines").agg(
        F.collect_set("position").alias("positions")
    )
    doc_id = F.when(~F.col("no_id"), F.col("id"))
    return drops_by_doc.select(
        F.struct(doc_id.alias("doc_id"), F.col("text_hash").alias("hash")).alias("key"),
        _runs_between(F.sort_array("positions"), F.col("n_lines")).alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return every row of ``docs`` with the dropped lines removed from its ``text``.

    Adds the original line count as ``n_lines`` and the removed line count as ``n_dropped``,
    replacing any existing columns with those names. A text without a bitmap is unchanged, even if
    null. A text with all its lines dropped becomes empty.
    """
    keep_col = unused_column_name(docs, "keep")
    joined = join_document_values(docs, bitmaps, keep_col)

    def select_kept_lines(lines: Column) -> Column:
        return F.flatten(
            F.transform(keep_col, lambda run: F.slice(lines, run.start + 1, run.length))
        )

    filtered_text = F.array_join(
        evaluate_once(F.split("text", "\n"), select_kept_lines), "\n"
    )
    n_lines = F.zeroifnull(F.regexp_count("text", F.lit("\n"))).cast("long") + 1
    n_kept = F.aggregate(keep_col, F.lit(0), lambda acc, run: acc + run.length)
    return (
        joined.withColumn("n_lines", n_lines)
        .withColumn("n_dropped", F.zeroifnull(F.col("n_lines") - n_kept))
        .withColumn(
            "text",
            F.when(F.col(keep_col).isNull(), F.col("text")).otherwise(filtered_text),
        )
        .drop(keep_col)
    )


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in map(_deduplicate_batch, filter(len, batches)):
        row_indexes = []
        positions = []
        n_lines = []
        digests = bytearray()
        for row_index, (text,) in enumerate(iter_arrow_rows(batch["text"])):
            normalized = [line.strip() for line in (text or b"").lower().split(b"\n")]
            eligible_positions = [
                i
                for i, line in enumerate(normalized)
                if len(line.decode()) >= min_length
            ]
            n_lines.append(len(normalized))
            row_indexes += [row_index] * len(eligible_positions)
            positions += eligible_positions
            digests += b"".join(
                xxh3_128_digest(normalized[i]) for i in eligible_positions
            )
        documents = batch.select(_DOCUMENT_KEY_COLUMNS).append_column(
            "n_lines", pa.array(n_lines, pa.int32())
        )
        lines = documents.take(pa.array(row_indexes, pa.int32()))
        lines = lines.append_column("position", pa.array(positions, pa.int32()))
        for name, hash_half in zip(
            _LINE_HASH_COLUMNS, np.frombuffer(digests, "<i8").reshape(-1, 2).T
        ):
            lines = lines.append_column(name, pa.array(hash_half))
        yield lines


def _deduplicate_batch(texts: pa.RecordBatch) -> pa.RecordBatch:
    order = pc.sort_indices(
        texts, [(name, "ascending") for name in _DOCUMENT_KEY_COLUMNS]
    )
    unique_indexes = order.filter(
        _group_start_mask(
            texts.select(_DOCUMENT_KEY_COLUMNS).take(order), _DOCUMENT_KEY_COLUMNS
        )
    )
    return texts if len(unique_indexes) == len(texts) else texts.take(unique_indexes)


def _group_start_mask(rows: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``."""
    values = (rows[name].to_numpy(zero_copy_only=False) for name in columns)
    return np.r_[True, np.any([column[1:] != column[:-1] for column in values], axis=0)]


def _scan_sorted_partition(
    min_documents: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences to drop, then those whose outcome may depend on adjacent partitions."""

    def with_settled_flag(rows: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
        return rows.append_column("settled", pa.repeat(settled, len(rows)))

    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        rows = rows.filter(
            _group_start_mask(
                rows, [*_LINE_HASH_COLUMNS, *_DOCUMENT_KEY_COLUMNS, "position"]
            )
        )
        is_first = _group_start_mask(rows, _LINE_HASH_COLUMNS)
        is_first_in_doc = is_first | _group_start_mask(rows, _DOCUMENT_KEY_COLUMNS)
        hash_group = np.cumsum(is_first) - 1
        running_doc_count = np.cumsum(is_first_in_doc)
        prior_doc_count = running_doc_count - running_doc_count[is_first][hash_group]
        is_frequent = (
            np.bincount(hash_group, is_first_in_doc)[hash_group] >= min_documents
        )
        is_pending = ((hash_group == 0) | (hash_group == hash_group[-1])) & (
            prior_doc_count < min_documents
        )
        yield with_settled_flag(
            rows.filter(is_frequent & ~is_pending & ~(is_first & keep_first)), True
        )
        pending = [rows.filter(is_pending)]
    for rows in pending:
        yield with_settled_flag(rows, False)


def _resolve_partition_boundaries(
    pending: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the occurrences to drop among those deferred at partition boundaries."""
    hash_window = Window.partitionBy(*_LINE_HASH_COLUMNS).orderBy(
        *_DOCUMENT_KEY_COLUMNS
    )
    ranked = pending.withColumns(
        {
            "document": F.dense_rank().over(hash_window),
            "place": F.row_number().over(
                hash_window.orderBy(*_DOCUMENT_KEY_COLUMNS, "position")
            ),
        }
    )
    with_doc_counts = ranked.withColumn(
        "documents", F.max("document").over(Window.partitionBy(*_LINE_HASH_COLUMNS))
    )
    is_dropped = (F.col("documents") >= min_documents) & (
        F.col("place") > int(keep_first)
    )
    return with_doc_counts.filter(is_dropped).select(pending.columns)


def _runs_between(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the runs of positions below ``n_lines``, excluding the sorted ``dropped_positions``."""
    starts = F.array_prepend(
        F.transform(dropped_positions, lambda position: position + 1), 0
    )
    runs = F.zip_with(
        starts,
        F.array_append(dropped_positions, n_lines),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run.length > 0)
