"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, 2012)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.corpus import document_key, first_rows, row_hash, unused_column_name
from starmart.llm.tiles import cogroup_by_tile
from starmart.llm.workers import batched_udf, ship_library
from starmart.operators.graph import find_component_representatives
from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize

# Segments this wide leave only a few unrelated fingerprints in a bucket, even among billions.
SEGMENTS = 2
SEGMENT_BITS = 64 // SEGMENTS
SHINGLE_SEED = 42
# One hash table lookup costs about as much as this many Hamming distance checks.
DISTANCES_PER_LOOKUP = 8
CANDIDATES_PER_BATCH = 2**20
_LINKS_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class TaskSizes:
    """Size limits that control how work is partitioned. They do not affect results.

    A bucket with at most ``bucket`` fingerprints is fetched whole. Larger buckets are searched in
    pages of about ``page`` fingerprints. The graph is contracted across the cluster until it has at
    most ``links`` edges, after which a single task computes its connected components.
    """

    bucket: int = 512
    page: int = 2**18
    links: int = 1_000_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bitwise majority of its shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each group is a
    connected component of the resulting graph.

    Texts are never truncated. Null, empty and blank texts have fingerprint zero and are matched
    like any other. Each input row produces one output row, even with null ids or duplicate rows. A
    group containing only null ids has a null ``component_id``. Other columns are ignored.
    """
    grouped = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance, sizes)
    )
    min_duplicate_id = F.when(F.count("*") > 1, F.min("key.doc_id")).alias("least")
    component_ids = materialize(grouped.groupBy("group").agg(min_duplicate_id).dropna())
    joined = lookup_join(grouped, component_ids, "group")
    component_id = F.coalesce("least", "key.doc_id").alias("component_id")
    return joined.select("key.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Keep only the row with the minimum id in each near-duplicate group, with all its columns.

    Null ids sort last, and a row hash breaks ties between equal ids.
    """
    key_col = unused_column_name(docs, "key")
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, sizes)
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    canonical_keys = materialize(
        grouped.groupBy("group").agg(min_key.alias(key_col)).select(key_col)
    )
    deduplicated = first_rows(
        docs.withColumn(key_col, document_key()), key_col, row_hash(docs)
    )
    return deduplicated.join(canonical_keys, key_col, "semi").drop(key_col)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be unique on ``fingerprint``. Any matching pair differs by at most
    ``max_distance // SEGMENTS`` bits in some segment, so only that Hamming ball needs probing. By
    symmetry, it is enough to probe buckets less than or equal to a fingerprint's own. In a large
    bucket, a probe also enumerates the ball around its other segment, which avoids comparing it
    with every near-duplicate of a frequent text.
    """
    ship_library(fingerprints.sparkSession)
    entries = fingerprints.select("fingerprint", F.explode(_buckets()).alias("bucket"))
    masks = F.lit(_hamming_ball(max_distance // SEGMENTS))
    probe_bucket = F.col("bucket").bitwiseXOR(F.col("mask"))
    expanded = entries.withColumn("mask", F.explode(masks)).where(
        probe_bucket <= F.col("bucket")
    )
    radius = max_distance - F.bit_count("mask")
    probes = expanded.select(
        "fingerprint", probe_bucket.alias("bucket"), radius.alias("radius")
    )

    bucket_counts = entries.groupBy("bucket").count()
    large_buckets = materialize(
        bucket_counts.where(F.col("count") > sizes.bucket).select("bucket")
    )
    edges = _search_small_buckets(
        lookup_join(entries, large_buckets, "bucket", "anti"), probes, max_distance
    )
    if large_buckets.isEmpty():
        return edges
    large_bucket_dfs = (
        lookup_join(df, large_buckets, "bucket", "semi") for df in (entries, probes)
    )
    pages = cogroup_by_tile(
        *map(materialize, large_bucket_dfs), "bucket", sizes.page, sizes.page
    )
    return edges.union(pages.applyInArrow(_search_page, _LINKS_SCHEMA))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, sizes: TaskSizes
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (a representative fingerprint)."""
    fingerprint_fn = partial(fingerprint, shingle_words=shingle_words)
    simhash = batched_udf(docs.sparkSession, fingerprint_fn, "long")(
        F.col("text").cast("binary")
    )
    fingerprinted = materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )
    distinct_fingerprints = materialize(fingerprinted.select("fingerprint").distinct())

    def resolve_components(edges: DataFrame) -> DataFrame:
        return materialize(edges.coalesce(1).mapInArrow(_resolve, _LINKS_SCHEMA))

    edges = link_fingerprints(distinct_fingerprints, max_distance, sizes)
    representatives = find_component_representatives(
        edges, sizes.links, resolve_components
    ).toDF("fingerprint", "group")
    joined = lookup_join(fingerprinted, representatives, "fingerprint")
    return joined.withColumn("group", F.coalesce("group", "fingerprint"))


def _buckets() -> Column:
    """Return a fingerprint's bucket key per hash table: the segment index followed by its bits."""
    segments = (
        F.shiftrightunsigned("fingerprint", index * SEGMENT_BITS).bitwiseAND(
            2**SEGMENT_BITS - 1
        )
        + (index << SEGMENT_BITS)
        for index in range(SEGMENTS)
    )
    return F.array(*segments)


@cache
def _hamming_ball(radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` bits of a segment."""
    flips = (combinations(range(SEGMENT_BITS), count) for count in range(radius + 1))
    return np.array(
        [sum(1 << bit for bit in bits) for choices in flips for bits in choices]
    )


def _search_small_buckets(
    entries: DataFrame, probes: DataFrame, max_distance: int
) -> DataFrame:
    """Find edges by comparing each probe with every fingerprint in its bucket."""
    buckets = entries.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("others")
    )
    # Spark estimates the probes to be no larger than the fingerprints and might broadcast them.
    candidates = lookup_join(
        probes.drop("radius"), buckets.hint("shuffle_hash"), "bucket", "inner"
    )

    def is_near_duplicate(other: Column) -> Column:
        return F.bit_count(other.bitwiseXOR(F.col("fingerprint"))).between(
            1, max_distance
        )

    matches = candidates.select(
        "fingerprint", F.filter("others", is_near_duplicate).alias("others")
    )
    return matches.where(F.size("others") > 0).mapInArrow(
        _spanning_links, _LINKS_SCHEMA
    )


def _search_page(entries: pa.Table, probes: pa.Table) -> pa.Table:
    """Probe one page of a large bucket, returning at most one edge per fingerprint."""
    nodes = np.r_[entries["fingerprint"].to_numpy(), probes["fingerprint"].to_numpy()]
    index = pd.Index(_other_segments(entries))
    queries = _other_segments(probes)
    roots = np.arange(len(nodes))
    radii = probes["radius"].to_numpy()
    for radius in np.unique(radii).tolist():
        probe_idx = np.flatnonzero(radii == radius)
        for query_idx, entry_idx in _find_within_radius(
            index, queries[probe_idx], radius
        ):
            roots = _merge_components(
                roots, len(index) + probe_idx[query_idx], entry_idx
            )
    return pa.table({"a": nodes, "b": nodes[roots]}).filter(nodes != nodes[roots])


def _other_segments(table: pa.Table) -> np.ndarray:
    """Return the segment of each row's fingerprint that is not part of its bucket key."""
    shift = np.where(table["bucket"].to_numpy() >> SEGMENT_BITS, 0, SEGMENT_BITS)
    return (table["fingerprint"].to_numpy() >> shift) & (2**SEGMENT_BITS - 1)


def _find_within_radius(
    index: pd.Index, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of positions in ``queries`` and ``index`` for pairs within ``radius`` bits."""
    ball_size = sum(math.comb(SEGMENT_BITS, count) for count in range(radius + 1))
    use_lookup = ball_size * DISTANCES_PER_LOOKUP < len(index)
    batch_size = math.ceil(
        CANDIDATES_PER_BATCH / (ball_size if use_lookup else len(index) or 1)
    )
    for start in range(0, len(queries), batch_size):
        segments = queries[start : start + batch_size, None]
        if use_lookup:
            positions = index.get_indexer((segments ^ _hamming_ball(radius)).ravel())
            hits = np.flatnonzero(positions >= 0)
            yield start + hits // ball_size, positions[hits]
        else:
            hits = np.flatnonzero(
                np.bitwise_count(segments ^ index.to_numpy()) <= radius
            )
            query_idx, entry_idx = np.divmod(hits, len(index))
            yield start + query_idx, entry_idx


def _spanning_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch's matches to at most one edge per fingerprint, preserving connectivity."""
    for batch in batches:
        neighbours = batch["others"]
        src = np.repeat(
            batch["fingerprint"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        yield _star_links(src, neighbours.flatten().to_numpy())


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield _star_links(
            *(column.to_numpy() for column in pa.concat_batches(all_batches).columns)
        )


def _star_links(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each node to the minimum node in its connected component."""
    nodes, node_idx = np.unique(np.r_[src, dst], return_inverse=True)
    roots = _merge_components(np.arange(len(nodes)), *node_idx.reshape(2, -1))
    return pa.record_batch({"a": nodes, "b": nodes[roots]})


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on edges ``(a, b)`` and return each node's root, its component's minimum."""
    a, b = roots[a], roots[b]
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        a, b = roots[a], roots[b]
    return roots
