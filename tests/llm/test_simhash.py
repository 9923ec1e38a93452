import random
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from starmart.llm import queries
from starmart.llm.simhash import (
    TaskSizes,
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.builders import row_multiset
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, make_corpus_df, generate_text

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size, 0) + 1)
        if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(docs: list[Doc], max_distance: int) -> list[tuple]:
    fingerprints = [compute_reference_fingerprint(doc.text) for doc in docs]
    unvisited, rows = set(range(len(docs))), []
    while unvisited:
        component = [unvisited.pop()]
        for a in component:
            neighbours = {
                b
                for b in unvisited
                if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component += neighbours
        component_id = min(
            (docs[a].doc_id for a in component if docs[a].doc_id is not None),
            default=None,
        )
        rows += [(docs[a].doc_id, fingerprints[a], component_id) for a in component]
    return rows


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    parent = {}

    def find_root(node: int) -> int:
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return {node: find_root(node) for node in parent}


def collect_with_unsigned_fingerprints(groups_df) -> list[tuple]:
    return [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    ]


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(length):
    for text in [
        "a b c d",
        "A  b\nC",
        "x x x x y",
        *(doc.text for doc in EDGE_CASE_DOCS[1:5]),
    ]:
        assert fingerprint(
            text.encode(), length
        ) % 2**64 == compute_reference_fingerprint(text, length)


@pytest.mark.parametrize(("distance", "links"), [(3, 20), (4, 10_000)])
def test_large_near_duplicate_groups_match_brute_force(
    spark, no_broadcast, distance, links
):
    rng, docs = random.Random(1), []
    for doc_id in range(400):
        words = generate_text(doc_id % 3, 150).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(150)] = f"edit{doc_id}"
        docs.append(Doc(doc_id, " ".join(words)))
    sizes = TaskSizes(bucket=4, page=4, links=links)
    result = near_duplicate_groups(make_corpus_df(spark, docs), 3, distance, sizes)
    assert row_multiset(collect_with_unsigned_fingerprints(result)) == row_multiset(
        brute_force_components(docs, distance)
    )


@pytest.mark.parametrize(
    ("distance", "page"), [(1, 2**18), (2, 2**18), (3, 2**18), (3, 1500)]
)
def test_skewed_bucket_components_match_all_pairs_comparison(spark, distance, page):
    rng = np.random.default_rng(distance)
    shared_bits = np.repeat(
        np.uint64(0xF0F0F0F0) ^ np.uint64([0, 1, 16, 3]), [5000, 900, 100, 600]
    )
    random_bits = rng.integers(0, 2**22, len(shared_bits), np.uint64) << np.uint64(10)
    half_width = np.uint64(32)
    fingerprints = np.unique(
        np.r_[
            shared_bits << half_width | random_bits,
            random_bits << half_width | shared_bits,
        ]
    )
    signed = fingerprints.view(np.int64)
    pairs = [
        (src, dst)
        for src, bits in zip(signed.tolist(), fingerprints)
        for dst in signed[np.bitwise_count(fingerprints ^ bits) <= distance].tolist()
    ]
    df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = link_fingerprints(df, distance, TaskSizes(page=page)).collect()
    assert find_connected_components(edges) == find_connected_components(pairs) != {}


def test_assigns_group_to_every_edge_case_doc(odd_docs):
    assert row_multiset(
        collect_with_unsigned_fingerprints(near_duplicate_groups(odd_docs))
    ) == row_multiset(brute_force_components(EDGE_CASE_DOCS, 3))


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert row_multiset(deduplicated_df.select(*Doc._fields)) == row_multiset(
        [EDGE_CASE_DOCS[n] for n in (0, 3, 4, 5, 8, 9, 11, 12)]
    )


def test_empty_input_returns_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []


def test_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    expected = brute_force_components(
        [Doc(doc["doc_id"], doc["text"]) for doc in docs], 3
    )
    result = queries.near_duplicates(spark, str(data_root / "sf0.001"))
    assert row_multiset(result) == row_multiset(
        [
            (doc_id, f"{bits:016x}", component_id)
            for doc_id, bits, component_id in expected
        ]
    )
