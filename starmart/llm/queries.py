"""Queries that run each operator with its production settings on the full tables of a data folder.

The folder contains ``documents``, their ``labels``, the ``benchmark`` used for decontamination,
and ``embeddings``. Texts and token ids are returned as counts and checksums, so that two runs can
be compared.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_leaks
from starmart.llm.language import identify_language, train_language_model
from starmart.llm.lines import apply_bitmaps, build_keep_bitmaps
from starmart.llm.mixing import Mix, assign_round_robin_weights, mix_sources
from starmart.llm.neighbours import nearest_neighbours
from starmart.llm.quality import QualityModel, score_quality, train_quality_model
from starmart.llm.secret_scan import BASE_RULES, SecretLedger
from starmart.llm.sharding import shard_for_key, write_shards
from starmart.llm.simhash import near_duplicate_groups
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizer import Vocabulary
from starmart.sources.tables import DataFolder
from starmart.storage.files import Location
from starmart.storage.scratch import materialize, get_checkpoint_dir

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 40
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
NUM_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50
QUALITY_THRESHOLD = 0.5


def new_run_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique output location for one run under the shared checkpoint directory."""
    return get_checkpoint_dir(spark) / f"{prefix}_{uuid.uuid4().hex[:12]}"


def write_and_summarize_tokens(docs: DataFrame, folder: Location) -> DataFrame:
    """Write token files for ``docs``, then read them back and summarize each document."""
    write_token_files(
        docs, folder, Vocabulary.from_file(TOKENIZER_FILE, EOS_TOKEN_ID, by_word=True)
    )
    return read_token_files(folder).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def standard_mix(docs: DataFrame) -> Mix:
    """Build a mix with the word count of ``docs``, round-robin weights 1-3 and up to 3 epochs."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, 1, 2, 3), volume=1.0, max_epochs=3
    )


def standard_quality_model(data: DataFolder) -> QualityModel:
    """Train a quality model on the folder's labels, holding out a third for evaluation."""
    train_labels = data.table("labels").filter(~_in_fold(1, of=3))
    return train_quality_model(
        data.table("documents"), train_labels, metadata=["n_chars"]
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus and return each document's offset, token count and checksum."""
    return write_and_summarize_tokens(
        _documents(spark, data_dir), new_run_folder(spark, "tokens")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest embeddings by cosine similarity for every fiftieth id."""
    embeddings = DataFolder(spark, data_dir).table("embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return nearest_neighbours(embeddings, queries, NUM_NEIGHBOURS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after adding one more."""
    sharded = write_shards(
        _documents(spark, data_dir), new_run_folder(spark, "shards"), NUM_SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(spark, "doc_id", NUM_SHARDS + 1).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix takes from each document."""
    return standard_mix(_documents(spark, data_dir)).usage()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document gives away benchmark items, how many, and how fully the worst."""
    data = DataFolder(spark, data_dir)
    worst_leak = F.get("leaks", 0)
    return find_leaks(data.table("documents"), data.table("benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        *(
            F.zeroifnull(worst_leak[metric]).alias(metric)
            for metric in ("score", "question_overlap", "answer_overlap")
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its transitive near-duplicate group."""
    groups = near_duplicate_groups(
        _documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and summarize each cleaned document."""
    docs = _documents(spark, data_dir)
    cleaned = apply_bitmaps(
        docs, materialize(build_keep_bitmaps(docs, min_documents=10, min_length=1))
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents, predict every document's language and flag weak matches."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_language_model(docs.filter(~held_out))
    language = F.col("language")
    return identify_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        language.nearest.alias("lang_pred"),
        language.score.alias("score"),
        (language.lang != language.nearest).alias("rejected"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    data = DataFolder(spark, data_dir)
    return score_quality(data.table("documents"), standard_quality_model(data)).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum for the three base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    findings = SecretLedger(new_run_folder(spark, "secrets")).scan(
        _documents(spark, data_dir)
    )
    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("documents")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
