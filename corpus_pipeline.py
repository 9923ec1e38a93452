"""From a raw corpus to token files: filter, deduplicate, decontaminate, mix and encode.

    spark-submit corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER

Each stage's output is checkpointed to shared storage and read back by the next stage, so losing an
executor only reruns its in-flight tasks. At most two checkpoints are retained at a time.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.quality import drop_low_quality
from starmart.llm.simhash import drop_near_duplicates
from starmart.session import build_session
from starmart.sources.tables import DataFolder
from starmart.storage.files import Location
from starmart.storage.scratch import CheckpointChain

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the data folder's labelled set.

    Each row is scored on its full text, with null treated as empty. A score of exactly 0.5 is kept.
    Null ids, duplicate rows and extra columns pass through. Without labels, all rows are kept.
    """
    model = queries.standard_quality_model(DataFolder(spark, sf_dir))
    return drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates by full text, keeping the lowest id in each group.

    Null, empty and blank texts form one group. Null ids sort last, ties are broken by row hash,
    and identical rows are kept once. Extra columns pass through.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item anywhere in their text.

    Null and empty texts are kept. Null ids, duplicate rows and extra columns pass through.
    """
    return drop_contaminated(docs, DataFolder(spark, sf_dir).table("benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so each source meets its target share of words.

    A document appears once per epoch that samples it, with its original id and a recomputed
    ``n_chars``. Texts without words are never sampled. A null source counts as its own source, and
    duplicate rows count as separate documents. Null ids and extra columns pass through.
    """
    mixed = queries.standard_mix(docs).documents()
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def encode_to_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to shared storage and return each row's location, length and checksum.

    Every row is written in full, including duplicates, ordered by id (nulls last), then text hash.
    A null or empty text encodes to just the end-of-document token. Extra columns are ignored.
    """
    return queries.write_and_summarize_tokens(
        docs, queries.new_run_folder(spark, "tokens")
    )


STAGES: list[Stage] = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_output", encode_to_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents. Empty input yields empty output at every stage."""
    return _apply_stages(STAGES, spark, sf_dir)


def _apply_stages(
    stages: Sequence[Stage], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = DataFolder(spark, sf_dir).table("documents")
    checkpoints = CheckpointChain()
    for _, stage in stages:
        docs = checkpoints.advance(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("tokens", help="new folder for the token files")
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    folder = Location(spark, args.tokens)
    if folder.names():
        parser.error(f"{args.tokens} is not empty")
    summary = queries.write_and_summarize_tokens(
        _apply_stages(STAGES[:-1], spark, args.data), folder
    )
    doc_count, token_count = summary.agg(
        F.count("*"), F.zeroifnull(F.sum("n_tokens"))
    ).first()
    print(f"{doc_count} documents and {token_count} tokens in {args.tokens}")


if __name__ == "__main__":
    main()
