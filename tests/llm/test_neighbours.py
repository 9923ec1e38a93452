import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.kdtree import KdTree
from starmart.llm.neighbours import (
    SearchSettings,
    chi_square_quantile,
    nearest_neighbours,
)

SMALL_CELLS = SearchSettings(cell_rows=100, block_queries=16, sample_size=60)
SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def make_embeddings_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def compute_recall(neighbours_df, vectors: np.ndarray, every: int, k: int = 5) -> float:
    """Return recall@k for ``neighbours_df``, asserting that its scores and ordering are exact."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = sorted(neighbours_df.collect()), []
    for query_id in range(0, len(unit_vectors), every):
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        true_neighbours = [
            n for n in np.argsort(-cosines, kind="stable") if n != query_id
        ][:k]
        query_rows = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(abs(row.score - cosines[row.vec_id]) < 1e-14 for row in query_rows)
        hits += [row.vec_id in true_neighbours for row in query_rows]
    assert len(hits) == len(rows)
    return np.mean(hits)


def test_chi_square_quantiles_match_reference_values():
    for dof, probability, expected in [
        (1, 0.95, 3.841),
        (6, 0.5, 5.348),
        (12, 0.99, 26.217),
    ]:
        assert chi_square_quantile(probability, dof) == pytest.approx(
            expected, abs=1e-3
        )


@pytest.mark.parametrize("reach", [0.0, 2.0, math.inf])
def test_kdtree_yields_all_points_within_radius_in_distance_order(reach):
    points = np.random.default_rng(0).normal(size=(3000, 4)).round(1)
    points[::3] = points[0]
    tree = KdTree(points, 7)
    distances = ((points - points[1]) ** 2).sum(axis=1)
    indexes = np.concatenate(list(tree.nearest_first(points[1], lambda: reach + 1e-9)))
    assert sorted(indexes) == np.flatnonzero(distances <= reach + 1e-9).tolist()
    assert (np.diff(distances[indexes]) > -1e-9).all()
    leaves = tree.leaves_within(points[1], reach + 1e-9)
    assert {tree.leaf_of(point) for point in points[indexes]} <= set(leaves)
    assert (len(leaves) == tree.leaves) == (reach == math.inf)


@pytest.mark.parametrize("spread", [0.1, 10.0])
def test_recall_holds_across_cells_parts_and_blocks(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(31, 40))[np.arange(1500) % 31]
    vectors += spread * rng.normal(size=vectors.shape)
    df = make_embeddings_df(spark, enumerate(vectors))
    result = nearest_neighbours(df, df.filter("vec_id % 10 = 0"), 5, SMALL_CELLS)
    assert compute_recall(result, vectors, every=10) >= 0.9


def test_heavily_duplicated_vector_breaks_ties_by_id(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors))
    result = nearest_neighbours(df, df.filter("vec_id % 6 = 0"), 5, SMALL_CELLS)
    assert compute_recall(result, vectors, every=6) == 1


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    valid_rows = [
        (1, [1e300, 0]),
        (2, [0, 1e-300]),
        (3, [-1, 0]),
        (3, [-1, 0]),
        (3, [5, 5]),
    ]
    df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors, 10), *valid_rows, (None, [1, 0])]
    )
    df = df.withColumns(
        {name: F.lit("mine") for name in ("vector", "cell", "score", "rank")}
    )
    assert sorted(map(tuple, nearest_neighbours(df, df, 5).collect())) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert nearest_neighbours(empty_df, single_row_df, 5).collect() == []
    assert nearest_neighbours(single_row_df, empty_df, 5).collect() == []


def test_query_recall_is_at_least_90_percent(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    result = queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    assert (
        compute_recall(result, np.array(embeddings["embedding"].to_pylist()), every=50)
        >= 0.9
    )
