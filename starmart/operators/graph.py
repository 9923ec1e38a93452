"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node ID) and component ``size``.

    ``nodes`` must have one column of distinct IDs, and ``edges`` two columns of those IDs.
    """
    representatives = find_component_representatives(edges)
    components = representatives.groupBy("host").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return (
        nodes.toDF("node")
        .join(lookup_join(representatives, components, "host"), "node", "left")
        .select(
            "node",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("size", F.lit(1)).alias("size"),
        )
    )


def find_component_representatives(
    edges: DataFrame,
    edge_threshold: int = 0,
    resolve_remaining: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Map each non-isolated ``node`` to its component's representative (``host``).

    Each iteration contracts every node into a nearby node chosen by hash. The graph shrinks by a
    constant factor on average, so even a long chain needs only a logarithmic number of
    progressively smaller iterations, and no component has to be collected in one place.

    Contraction stops once at most ``edge_threshold`` edges remain. ``resolve_remaining`` must map
    the nodes of those edges to their representatives.
    """
    edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    contractions = []
    while edges.count() > edge_threshold:
        contraction = _choose_representatives(edges, seed=len(contractions))
        contractions.append(contraction)
        relabelled = _map_to_representatives(
            _map_to_representatives(edges, "a", contraction),
            "b",
            contraction,
            keys_like=edges,
        )
        edges = materialize(_normalize_edges(relabelled))

    representatives = resolve_remaining(edges).toDF("node", "host")
    for contraction in reversed(contractions):
        representatives = materialize(
            _map_to_representatives(contraction, "host", representatives)
        )
    return representatives


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour, or to that neighbour's choice if it hashes lower.

    The two-hop lookahead contracts a star subgraph in a single iteration.
    """

    def build_sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(column, F.lit(seed)).alias("hash"), F.col(column).alias("id")
        )

    symmetric_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
    first_hop = symmetric_edges.groupBy("node").agg(
        F.min(build_sort_key("other"))["id"].alias("first")
    )
    neighbour_keys = symmetric_edges.select(F.col("other").alias("first"))
    second_hop = lookup_join(
        first_hop, first_hop.toDF("first", "second"), "first", keys_like=neighbour_keys
    )
    representative = F.least(build_sort_key("first"), build_sort_key("second"))["id"]
    return materialize(second_hop.select("node", representative.alias("host")))


def _map_to_representatives(
    df: DataFrame,
    column: str,
    representatives: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined = lookup_join(
        df, representatives.toDF(column, "next"), column, keys_like=keys_like
    )
    return joined.withColumn(column, F.coalesce("next", column)).drop("next")
