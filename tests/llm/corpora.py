"""Small test corpora. All texts are synthetic."""

import random
from collections import namedtuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = namedtuple("Doc", "doc_id text lang source", defaults=["en", "web"])

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "key _key hash tie origin number task shift count first place size start end keep cuts "
    "fingerprint group bucket blob path rules spans score leaks language label epoch block name"
).split()
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def make_corpus_df(
    spark: SparkSession, docs: list[Doc], partitions: int = 3
) -> DataFrame:
    df = spark.createDataFrame(
        pa.Table.from_pylist([doc._asdict() for doc in docs], _SCHEMA)
    )
    return df.coalesce(partitions).withColumn("n_chars", F.length("text").cast("long"))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with operator column names, plus a map column with a dotted name."""
    extra_cols = {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns(extra_cols | {"a.b": F.create_map(F.lit("k"), F.lit(1))})


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


EDGE_CASE_DOCS = [
    Doc(1, None),
    Doc(2, ""),
    Doc(3, " \t\r\n\x0b\x0c", None, None),
    Doc(4, "One"),
    Doc(5, "ÉCOLE e\u0301cole\u00a0Straße İ 😀\x00 漢字\u2028end\n", "fr", "Émile"),
    Doc(6, generate_text(6, 60_000), "en", None),
    Doc(7, generate_text(7, 30)),
    Doc(7, generate_text(7, 30)),
    Doc(7, generate_text(8, 30), None, "books"),
    Doc(None, generate_text(9, 30)),
    Doc(None, None, None, None),
    Doc(-(2**62), generate_text(7, 30), "de", "books"),
    Doc(2**62, "  two\twords  "),
]
