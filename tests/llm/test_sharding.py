import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.sharding import jump_hash, rows_to_move, write_shards
from tests.builders import row_multiset
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, make_corpus_df

KEYS = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def get_ordered_ids_by_shard(rows: list) -> dict[int, list]:
    """Return each shard's document IDs in slot order, asserting that slots are contiguous."""
    ids_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(ids_by_shard[row.shard])
        ids_by_shard[row.shard].append(row.doc_id)
    return ids_by_shard


def test_jump_hash_matches_reference_implementation():
    for num_shards in (1, 2, 40, 2**31 - 1):
        expected = [reference_jump_hash(key, num_shards) for key in KEYS[:500].tolist()]
        assert jump_hash(KEYS[:500], num_shards).tolist() == expected


def test_shards_are_balanced_and_resharding_moves_minimal_keys():
    before = jump_hash(KEYS, 40)
    after = jump_hash(KEYS, 50)
    assert np.abs(np.bincount(before) / (len(KEYS) / 40) - 1).max() < 0.12
    assert after[before != after].min() == 40
    assert abs((before != after).mean() - 10 / 50) < 0.01


def test_writes_all_edge_case_docs(odd_docs, folder):
    sharded_df = write_shards(
        odd_docs.withColumn("SLOT", F.lit("mine")), folder / "shards", 3
    )
    rows = sharded_df.collect()
    assert set(sharded_df.columns) == {*odd_docs.columns, "shard", "slot"}
    assert row_multiset(
        [(row.doc_id, row.text, row.lang, row.source) for row in rows]
    ) == row_multiset(EDGE_CASE_DOCS)
    assert {(row.tie, row.number, row.task) for row in rows} == {
        ("my tie", "my number", "my task")
    }
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    for ids in get_ordered_ids_by_shard(rows).values():
        assert ids == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))


def test_skewed_key_is_written_by_multiple_tasks(spark, folder, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = make_corpus_df(
        spark, [Doc(n if n % 2 else 0, "same") for n in range(2000)], partitions=8
    )
    rows = write_shards(docs, folder / "shards", 20).collect()
    (hot_shard,) = {row.shard for row in rows if row.doc_id == 0}
    assert sum(map(len, get_ordered_ids_by_shard(rows).values())) == 2000
    assert len((folder / "shards" / f"shard={hot_shard}").names("part-")) > 1


def test_resharding_moves_only_rows_assigned_to_new_shards(spark, folder):
    docs = make_corpus_df(spark, [Doc(n, "text") for n in range(300)])
    moved_df = rows_to_move(write_shards(docs, folder / "four", 4), 6).select(
        "doc_id", "shard"
    )
    expected_df = (
        write_shards(docs, folder / "six", 6)
        .filter("shard >= 4")
        .select("doc_id", "shard")
    )
    assert row_multiset(moved_df) == row_multiset(expected_df)


def test_empty_input_writes_no_shards(no_docs, folder):
    assert write_shards(no_docs, folder / "shards", 4).collect() == []


def test_query_returns_metadata_for_stored_documents(spark, data_dir):
    rows = queries.document_shards(spark, data_dir).collect()
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    contents = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = [
        (n, len(text) + 16, zlib.crc32(text), "key") for n, text in contents.items()
    ]
    assert row_multiset([row[:4] for row in rows]) == row_multiset(expected)
    assert set(get_ordered_ids_by_shard(rows)) == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in rows)
