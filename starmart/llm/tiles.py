"""Skew-tolerant cogrouping that salts each key's build and probe rows into tiles."""

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize


def cogroup_by_tile(
    build_df: DataFrame, probe_df: DataFrame, key: str, part_rows: int, block_rows: int
) -> PandasCogroupedOps:
    """Cogroup by ``key`` in tiles of about ``part_rows`` build rows and ``block_rows`` probe rows.

    Each pair of build and probe rows with the same key appears in exactly one tile. Keys present on
    only one side produce no tiles. Rows are salted by a hash of each side's first column, which
    must be unique within a key. Because assignment is by hash, either side of a tile may be empty.
    """

    def count_splits(df: DataFrame, split_size: int, count_col: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / split_size).alias(count_col))

    def hash_salt(count_col: str, df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(df.columns[0]), F.col(count_col))

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def assign_tiles(df: DataFrame, part: Column, block: Column) -> DataFrame:
        with_counts = lookup_join(df, split_counts, key, "inner")
        return with_counts.select(*df.columns, part.alias("part"), block.alias("block"))

    parts = count_splits(build_df, part_rows, "parts")
    blocks = count_splits(probe_df, block_rows, "blocks")
    split_counts = materialize(parts.join(blocks, key))
    tile_keys = [key, "part", "block"]
    build_df = assign_tiles(
        build_df, hash_salt("parts", build_df), explode_salts("blocks")
    )
    probe_df = assign_tiles(
        probe_df, explode_salts("parts"), hash_salt("blocks", probe_df)
    )
    return build_df.groupBy(tile_keys).cogroup(probe_df.groupBy(tile_keys))
