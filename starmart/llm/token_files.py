"""Read and write a corpus as seekable, checksummed token id files with a Parquet manifest.

Executors access the files through Arrow filesystems, so the folder can be on a shared mount, HDFS,
S3 or GCS. Each file is renamed to its final name only once complete, and a retried task rewrites
the same file. The manifest is written last: a folder without one is not a valid token store.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.token_format import TokenFileReader, TokenFileWriter
from starmart.llm.tokenizer import Vocabulary, encoder_for
from starmart.llm.workers import iter_arrow_rows, ship_library
from starmart.storage.files import Location, MissingDataError, overwrite_writer
from starmart.storage.scratch import materialize

MANIFEST = "manifest"
TOKENS_PER_BATCH = 2**20
_MANIFEST_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "file": pa.string(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary(), "file": pa.string()}
)


def write_token_files(
    docs: DataFrame,
    folder: Location,
    vocabulary: Vocabulary,
    *,
    frame_bytes: int = 2**16,
    file_tokens: int = 2**26,
    file_documents: int = 2**20,
) -> None:
    """Tokenize each text in full and write the ids to ``folder`` in ascending ``doc_id`` order.

    A frame is closed after the document that reaches ``frame_bytes``, and a file after the one that
    reaches ``file_tokens``, so documents are never split. Files also roll over at
    ``file_documents``, which bounds their document lists even when documents are very short. A null
    or empty text is encoded as just the EOS token. Null ids sort last, a hash of the text breaks
    ties between equal ids, and duplicate rows are all stored. An empty corpus produces a store with
    no token files. Other columns are ignored.
    """
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{folder.path} already holds a token store")
    ship_library(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("text").alias("tie"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    sorted_texts = texts.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    limits = frame_bytes, file_tokens, file_documents
    write_fn = partial(_write_partition, folder.absolute().path, vocabulary, *limits)
    files = materialize(
        sorted_texts.mapInArrow(write_fn, from_arrow_schema(_MANIFEST_SCHEMA))
    )

    preceding_files = Window.orderBy("part", "file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = files.select(
        "file", F.zeroifnull(F.sum("n_tokens").over(preceding_files)).alias("start")
    )
    manifest = files.drop("part").join(offsets, "file")
    overwrite_writer(manifest).mode("errorifexists").save((folder / MANIFEST).path)


def read_token_files(
    folder: Location, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those whose ``doc_id`` is in ``requested_ids``.

    Each row has ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers), ``start`` (the token
    offset within the store) and ``file``. Only frames containing a requested document are fetched,
    and a checksum mismatch fails the job. Unknown ids produce no rows.
    """
    if not (folder / MANIFEST).is_finished():
        raise MissingDataError(f"{folder.path} holds no finished token store")
    ship_library(folder.spark)
    manifest = folder.spark.read.parquet((folder / MANIFEST).path)
    if requested_ids is None:
        requests = manifest.select("file", "start", F.lit(None).cast("array<int>"))
    else:
        stored = manifest.select(
            "file", "start", F.posexplode("doc_ids").alias("position", "id")
        )
        join_condition = F.col("id").eqNullSafe(F.col("doc_id"))
        matched = stored.join(requested_ids.select("doc_id"), join_condition, "semi")
        requests = matched.groupBy("file", "start").agg(
            F.sort_array(F.collect_list("position"))
        )
    repartitioned = requests.toDF("file", "start", "positions").repartition(
        max(manifest.count(), 1)
    )
    read_fn = partial(_read_files, folder.absolute().path)
    return repartitioned.mapInArrow(read_fn, from_arrow_schema(_DOCUMENTS_SCHEMA))


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe=":/@"))


def _write_partition(
    address: str,
    vocabulary: Vocabulary,
    frame_bytes: int,
    file_tokens: int,
    file_documents: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(address)
    encoder = encoder_for(vocabulary)
    partition_id = TaskContext.get().partitionId()
    documents = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
        for batch in batches
    )
    for file_index, first_doc in enumerate(documents):
        fs.create_dir(folder)
        temp_path = posixpath.join(folder, f".draft-{uuid.uuid4().hex}")
        with fs.open_output_stream(temp_path, compression=None) as sink:
            writer = TokenFileWriter(sink, encoder.id_bytes, frame_bytes)
            for doc_id, ids in chain([first_doc], documents):
                writer.add(doc_id, ids)
                if (
                    writer.n_tokens >= file_tokens
                    or len(writer.doc_ids) >= file_documents
                ):
                    break
            writer.finish()
        filename = f"tokens-{partition_id:07d}-{file_index:05d}.zst"
        fs.move(temp_path, posixpath.join(folder, filename))
        yield pa.record_batch(
            [[partition_id], [filename], [writer.n_tokens], [writer.doc_ids]],
            _MANIFEST_SCHEMA,
        )


def _read_files(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(address)
    for filename, start, positions in chain.from_iterable(
        iter_arrow_rows(*b.columns) for b in batches
    ):
        with fs.open_input_file(posixpath.join(folder, filename)) as source:
            reader = TokenFileReader(source, source.size())
            positions = positions or range(len(reader.doc_ids))
            rows, buffered_tokens = [], 0
            for pos in positions:
                ids = reader.ids(pos).astype("<u4")
                rows.append(
                    (
                        reader.doc_ids[pos],
                        start + reader.starts[pos],
                        ids.tobytes(),
                        filename,
                    )
                )
                buffered_tokens += len(ids)
                if buffered_tokens >= TOKENS_PER_BATCH or pos == positions[-1]:
                    yield pa.record_batch(list(zip(*rows)), _DOCUMENTS_SCHEMA)
                    rows, buffered_tokens = [], 0
