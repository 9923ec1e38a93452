"""Approximate nearest neighbour search by cosine, using stable projections (Sun et al., 2014).

A Gaussian random projection to ``m`` dimensions scales a squared distance by a factor that is
chi-square distributed with ``m`` degrees of freedom. A query therefore verifies candidates in order
of projected distance, and stops early once any vector closer than its k-th best match would, with
the required confidence, have a smaller projected distance than the next candidate.

The top levels of a kd-tree over the projections partition the vectors into cells, and each task
builds the subtree for its cell. A query searches its own cell first, and then only the other cells
that the stopping condition does not prune.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.corpus import bounded_sample, first_rows
from starmart.llm.kdtree import KdTree, required_depth
from starmart.llm.tiles import cogroup_by_tile
from starmart.llm.workers import batched_udf, iter_arrow_rows
from starmart.storage.scratch import materialize

LEAF_ROWS = 64
SAMPLED_ROWS_PER_CELL = 8
# Prevents rounding errors from pruning a vector that ties with the k-th best match.
ROUNDING_TOLERANCE = 1e-12
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. Each true neighbour is found with probability at least ``confidence``.

    A task holds about ``cell_rows`` vectors and ``block_queries`` queries. Cell boundaries are
    fitted on at most ``sample_size`` vectors, and all vectors are then assigned to cells.
    """

    projections: int = 12
    confidence: float = 0.98
    cell_rows: int = 16_384
    block_queries: int = 512
    sample_size: int = 131_072
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The score is
    the exact cosine similarity, with ties broken by the smaller id. A query never matches its own
    id, and matches all other vectors if there are fewer than ``k``. Rows are excluded if their id
    is null, or if their vector is null, empty, zero, has a null or non-finite component, or does
    not have the most common dimension. Duplicate ids are resolved to their lexicographically
    smallest vector. An empty input produces no rows.

    Duplicate vectors are indexed only under their ``k + 1`` smallest ids, since no other id can
    appear in a result.
    """
    spark = vectors.sparkSession
    vectors = _select_valid_vectors(vectors)
    dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dim, n_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    axes = np.random.default_rng(settings.seed).standard_normal(
        (dim, settings.projections)
    )
    space = _Projection(
        axes, chi_square_quantile(settings.confidence, settings.projections)
    )

    def filter_and_deduplicate(df: DataFrame) -> DataFrame:
        matching_dim = df.where(F.size("vector") == dim)
        return matching_dim.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    cell_tree = _fit_cells(
        vectors.where(F.size("vector") == dim), n_vectors, space, settings
    )
    primary_cell = batched_udf(
        spark, lambda vector: cell_tree.leaf_of(space.project(vector)), "int"
    )("vector")
    entries = first_rows(filter_and_deduplicate(vectors), "vector", "vec_id", k + 1)
    entries = materialize(entries.withColumn("cell", primary_cell))
    valid_queries = filter_and_deduplicate(
        _select_valid_vectors(queries)
    ).withColumnRenamed("vec_id", "query_id")
    valid_queries = materialize(valid_queries.withColumn("cell", primary_cell))
    search = partial(_search_cells, entries, partial(_search_cell, space, k), settings)

    primary_matches = _top_k_per_query(
        search(valid_queries.withColumn("floor", F.lit(-math.inf))), k
    )
    if cell_tree.leaves == 1:
        return primary_matches
    primary_matches = materialize(primary_matches)

    def find_candidate_cells(vector: list[float], min_score: float) -> list[int]:
        return cell_tree.leaves_within(space.project(vector), space.reach(min_score))

    min_scores = primary_matches.where(F.col("rank") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    bounded_queries = valid_queries.join(min_scores, "query_id", "left").fillna(
        -math.inf, "floor"
    )
    candidate_cells = batched_udf(spark, find_candidate_cells, "array<int>")(
        "vector", "floor"
    )
    visits = bounded_queries.withColumn(
        "cell", F.array_remove(candidate_cells, F.col("cell"))
    )
    secondary_matches = search(
        materialize(visits).withColumn("cell", F.explode("cell"))
    )
    return _top_k_per_query(
        primary_matches.drop("rank").unionByName(secondary_matches), k
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``, computed by bisection."""
    if not 0 < probability < 1:
        raise ValueError("the probability must lie strictly between 0 and 1")

    def cdf(value: float) -> float:
        half = value / 2
        powers = (degrees_of_freedom / 2 + n for n in range(int(value) + 100))
        return sum(
            math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _scale_vectors(vectors: np.ndarray | list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms after exact power-of-two scaling, so squares cannot overflow."""
    vectors = np.asarray(vectors, np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=-1))


@dataclass(frozen=True)
class _Projection:
    """A random projection onto ``axes``. ``stretch`` is an upper confidence bound on distortion."""

    axes: np.ndarray
    stretch: float

    def project(self, vectors: np.ndarray | list[float]) -> np.ndarray:
        vectors, norms = _scale_vectors(vectors)
        return vectors @ self.axes / norms[..., None]

    def reach(self, cosine: float) -> float:
        """Return the squared search radius in projected space for the given cosine similarity."""
        return self.stretch * (2 - 2 * cosine + ROUNDING_TOLERANCE)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    vec_id = F.col("vec_id").cast("long")
    return df.where(is_valid).select(vec_id, F.col("embedding").alias("vector"))


def _fit_cells(
    vectors: DataFrame, n_vectors: int, space: _Projection, settings: SearchSettings
) -> KdTree:
    depth = required_depth(n_vectors, settings.cell_rows)
    if not depth:
        return KdTree(np.empty((0, settings.projections)), 0)
    projected = batched_udf(vectors.sparkSession, space.project, "array<double>")(
        "vector"
    )
    sample = bounded_sample(vectors.select("vector"), "vector", settings.sample_size)
    points = _to_matrix(sample.select(projected).toArrow()[0])
    return KdTree(
        points, min(depth, required_depth(len(points), SAMPLED_ROWS_PER_CELL))
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _search_cells(
    entries: DataFrame, search: partial, settings: SearchSettings, visits: DataFrame
) -> DataFrame:
    """Cogroup each cell's entries and queries into bounded tiles and run ``search`` on each tile."""
    vectors = entries.select("vec_id", "cell", "vector")
    queries = visits.select("query_id", "cell", "vector", "floor")
    tiles = cogroup_by_tile(
        vectors, queries, "cell", settings.cell_rows, settings.block_queries
    )
    return tiles.applyInArrow(
        lambda left, right: search(left, right), from_arrow_schema(_MATCHES_SCHEMA)
    )


def _search_cell(
    space: _Projection, k: int, entries: pa.Table, visits: pa.Table
) -> pa.Table:
    """Return the top ``k`` entries for each query that meet its minimum score (``floor``)."""
    if not entries.num_rows or not visits.num_rows:
        return _MATCHES_SCHEMA.empty_table()
    entries = entries.sort_by("vec_id")
    ids, (vectors, norms) = entries["vec_id"].to_numpy(), _scale_vectors(
        _to_matrix(entries["vector"])
    )
    tree = KdTree(space.project(vectors), required_depth(len(ids), LEAF_ROWS))

    def search(
        query_id: int, vector: list[float], min_score: float
    ) -> tuple[np.ndarray, ...]:
        query, norm = _scale_vectors(vector)
        best_ids = np.empty(0, np.int64)
        best_scores = np.empty(0)
        for candidates in tree.nearest_first(
            space.project(query), lambda: space.reach(min_score)
        ):
            scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query) / (
                norms[candidates] * norm
            )
            if (
                is_match := (scores >= min_score) & (ids[candidates] != query_id)
            ).any():
                best_ids = np.append(best_ids, ids[candidates[is_match]])
                best_scores = np.append(best_scores, scores[is_match])
                top_k = np.lexsort((best_ids, -best_scores))[:k]
                best_ids = best_ids[top_k]
                best_scores = best_scores[top_k]
                min_score = best_scores[-1] if len(best_scores) == k else min_score
        return np.full(len(best_scores), query_id), best_ids, best_scores

    query_rows = iter_arrow_rows(visits["query_id"], visits["vector"], visits["floor"])
    match_columns = zip(*(search(*row) for row in query_rows))
    return pa.table(
        [np.concatenate(column) for column in match_columns], schema=_MATCHES_SCHEMA
    )
