"""Mix the sources of a corpus to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. A block is
sampled for every output slot, and blocks are joined to slots on the block index. These steps use
only word counts; texts are shuffled only when text output is requested from the mix.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import (
    WHITESPACE_CHARS,
    evaluate_once,
    document_key,
    first_rows,
    row_hash,
    unused_column_name,
)
from starmart.llm.mix_schedule import Schedule, source_targets
from starmart.llm.workers import batched_udf, iter_arrow_rows
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import with_running_totals
from starmart.storage.scratch import materialize

SOURCES_PER_TASK = 100_000
SLOTS_PER_TASK = 2**20
_WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
# Enough bits to scale any double's mantissa to an integer.
_MANTISSA_BITS = 54
_SLOTS_SCHEMA = (
    "shard long, slot long, source_number long, epoch long, block long, length long"
)


@dataclass(frozen=True)
class Mix:
    """A weighted mix of ``docs``. ``packed`` holds each input row's number and word count.

    ``spans`` defines the mix. Each span maps ``n_words`` words of document ``number``, starting at
    ``first_word``, to an ``offset`` within the block at ``slot`` of ``shard``, for a given ``epoch``.
    """

    docs: DataFrame
    packed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, source size and target, and sampled words (``taken``)."""
        sampled_words = self.spans.groupBy("number").agg(
            F.sum("n_words").alias("taken")
        )
        rows = self.packed.join(sampled_words, "number", "left").fillna(0, "taken")
        return rows.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mix with the input columns, one row per sampled document and epoch.

        A document whose blocks were all sampled keeps its exact text. Otherwise, its text is the
        sampled spans concatenated in their original order.
        """
        sorted_spans = F.sort_array(F.collect_list(F.struct("first_word", "n_words")))
        sampled = self.spans.groupBy("key", "number", "epoch").agg(
            F.when(F.sum("n_words") < F.max("size"), sorted_spans).alias("cuts")
        )
        rows, spans_col = self._with_documents(sampled)

        def extract_spans(words: Column) -> Column:
            return F.transform(spans_col, lambda span: _excerpt(words, span))

        excerpts = F.array_join(
            evaluate_once(_words_with_whitespace(), extract_spans), ""
        )
        text = F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(excerpts)
        return rows.withColumn("text", text).drop(spans_col)

    def blocks(self) -> DataFrame:
        """Return a row per block: ``shard``, ``slot``, ``source``, ``doc_ids``, ``n_words``, ``text``.

        Documents within a block's text are separated by a line feed.
        """
        span_struct = F.struct("shard", "slot", "offset", "first_word", "n_words")
        sampled = self.spans.groupBy("key", "number").agg(
            F.collect_list(span_struct).alias("cuts")
        )
        rows, spans_col = self._with_documents(sampled)

        def add_span_text(words: Column) -> Column:
            return F.transform(
                spans_col, lambda span: span.withField("text", _excerpt(words, span))
            )

        excerpts = rows.select(
            "doc_id",
            "source",
            F.inline(evaluate_once(_words_with_whitespace(), add_span_text)),
        )
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        return excerpts.groupBy("shard", "slot", "source").agg(
            sorted_spans["doc_id"].alias("doc_ids"),
            F.sum("n_words").alias("n_words"),
            F.array_join(sorted_spans["text"], "\n").alias("text"),
        )

    def _with_documents(self, sampled: DataFrame) -> tuple[DataFrame, str]:
        """Join ``sampled`` to its documents, returning the result and the spans column name."""
        key_col = unused_column_name(self.docs, "key")
        spans_col = unused_column_name(self.docs, "cuts")
        deduplicated = first_rows(
            self.docs.withColumn(key_col, _row_key(self.docs)), key_col, key_col
        )
        doc_spans = materialize(
            sampled.select(F.col("key").alias(key_col), F.col("cuts").alias(spans_col))
        )
        return deduplicated.join(doc_spans, key_col).drop(key_col), spans_col


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Sample ``volume`` times the corpus word count, allocated across ``source`` values by weight.

    Words are split on ASCII whitespace. No source is used more than ``max_epochs`` times, and each
    meets its target to the nearest word. The mix is deterministic given the rows and the ``seed``.

    Any number of sources is supported. For many sources, pass ``weights`` as a DataFrame with one
    row of ``source`` and ``weight`` per source.

    Null is a valid source, keyed by None. Sources without a weight are not sampled. Null, empty and
    blank texts have no words and are never sampled; a very long text spans many blocks. Each row is
    a separate document, including duplicates and rows with null ids. An empty corpus produces an
    empty mix. Other columns pass through ``Mix.documents`` regardless of their names.
    """
    spark = docs.sparkSession
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long")
    doc_sizes = materialize(
        docs.select(_row_key(docs).alias("key"), "source", word_count.alias("size"))
    )
    weights = (
        weights if isinstance(weights, DataFrame) else _weight_table(spark, weights)
    )
    sources = _summarize_sources(doc_sizes, weights)
    sources = sources.withColumn(
        "target", _target_word_count(sources, volume, max_epochs)
    )

    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source").alias("name")
    joined = lookup_join(
        doc_sizes.select(join_key, "key", "size"), sources.select(join_key, "*"), "name"
    )
    packed = _pack_documents(joined, seed)
    slots = _assign_slots(sources, block_words, shard_blocks, seed).hint("shuffle_hash")
    sampled = _split_into_blocks(packed, block_words).join(
        slots, ["source_number", "block"]
    )
    n_words = F.least("n_words", F.col("length") - F.col("offset"))
    spans = sampled.withColumn("n_words", n_words).filter(F.col("n_words") > 0)
    return Mix(docs, packed, spans.drop("source_number", "length"))


def assign_round_robin_weights(docs: DataFrame, *weights: float) -> DataFrame:
    """Assign ``weights`` round-robin to the corpus's sources, in code point order with null last."""
    sources = _with_source_number(materialize(docs.select("source").distinct()))
    weight_index = (F.col("source_number") % len(weights)).cast("int")
    return sources.select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def _weight_table(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    columns = {"source": list(weights), "weight": list(map(float, weights.values()))}
    schema = pa.schema({"source": pa.string(), "weight": pa.float64()})
    return spark.createDataFrame(pa.table(columns, schema))


def _with_source_number(sources: DataFrame, **totals: Column) -> DataFrame:
    with_totals = with_running_totals(
        sources, [F.asc_nulls_last("source")], {"place": F.lit(1), **totals}
    )
    return with_totals.withColumn("source_number", F.col("place") - 1)


def _summarize_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's number, size, weight and starting word offset in the corpus."""
    rows = doc_sizes.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    size = F.col("source_size")
    weight = F.zeroifnull(F.max("weight")).cast("double")
    totals = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), weight.alias("weight")
    )
    numbered = _with_source_number(
        materialize(totals.filter(size.isNotNull())), end=size
    )
    start = (F.col("end") - size).alias("source_start")
    return materialize(
        numbered.select("source", "source_number", "source_size", "weight", start)
    )


def _target_word_count(sources: DataFrame, volume: float, max_epochs: float) -> Column:
    """Return an expression for each source's target word count, matching ``source_targets``.

    Sources are aggregated into two pools, capped and uncapped. Any source whose share exceeds its
    cap moves to the capped pool, and this repeats until convergence. Weights are summed as integer
    mantissas per binary exponent, so the sum does not depend on row order.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    total_words, has_negative_weight = sources.agg(
        F.zeroifnull(F.sum(size)), F.bool_or(weight < 0)
    ).first()
    if has_negative_weight:
        raise ValueError("weights must not be negative")
    exponent = F.floor(F.log2(weight))
    mantissa = (
        (weight / F.pow(2.0, exponent) * 2**_MANTISSA_BITS)
        .cast("long")
        .cast("decimal(38)")
    )
    cap = size * float(max_epochs)
    is_capped = F.lit(False)
    previous_weights = None
    while True:
        pools = sources.filter(weight > 0).groupBy(is_capped.alias("used_up"), exponent)
        pool_sizes, pool_weights = [0, 0], [0, 0]
        for pool, power, size_sum, mantissa_sum in pools.agg(
            F.sum(size), F.sum(mantissa)
        ).collect():
            pool_sizes[pool] += size_sum
            pool_weights[pool] += int(mantissa_sum) * Fraction(2) ** (
                power - _MANTISSA_BITS
            )
        uncapped_target, _ = source_targets(
            pool_sizes, pool_weights, volume * total_words, max_epochs
        )
        share = weight * uncapped_target / float(pool_weights[0] or 1)
        if pool_weights == previous_weights:
            return F.when(is_capped, cap).otherwise(share)
        is_capped = is_capped | (share > cap)
        previous_weights = pool_weights


def _row_key(docs: DataFrame) -> Column:
    return document_key(row_hash(docs))


def _words_with_whitespace() -> Column:
    return F.regexp_extract_all(
        "text", F.lit(f"{_WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
    )


def _excerpt(words: Column, span: Column) -> Column:
    return F.array_join(
        F.slice(words, span.first_word.cast("int") + 1, span.n_words.cast("int")), ""
    )


def _pack_documents(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Assign each document a ``number`` and a ``start`` word offset within its source."""
    with_sort_keys = doc_sizes.withColumns(
        {"draw": F.xxhash64(F.lit(seed), "key"), "origin": F.spark_partition_id()}
    )
    sort_cols = ["source_number", "draw", "key", "origin"]
    with_totals = with_running_totals(
        with_sort_keys, sort_cols, {"end": F.col("size"), "number": F.lit(1)}
    )
    start = F.col("end") - F.col("size") - F.col("source_start")
    output_cols = [
        "key",
        "number",
        "source",
        "source_number",
        "size",
        "source_size",
        "target",
    ]
    return materialize(with_totals.select(*output_cols, start.alias("start")))


def _split_into_blocks(packed: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per block that it overlaps."""
    start = F.col("start")
    end = F.col("start") + F.col("size")
    first_block, last_block = (
        F.call_function("div", offset, F.lit(block_words))
        for offset in (start, end - 1)
    )
    blocks = packed.filter(F.col("size") > 0).withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    return blocks.select(
        *("key", "number", "size", "source", "source_number", "block"),
        (span_start - block_start).alias("offset"),
        (span_start - start).alias("first_word"),
        (F.least(end, block_start + block_words) - span_start).alias("n_words"),
    )


def _assign_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a block to every slot. Each task handles one source group for a subset of shards."""
    schedule_args = (block_words, shard_blocks, seed)
    group_size = SOURCES_PER_TASK
    target_words = F.bround("target").cast("long").alias("words")
    sorted_sources = F.sort_array(
        F.collect_list(F.struct("source_number", "source_size", target_words))
    )
    group_id = F.call_function("div", F.col("source_number"), F.lit(group_size)).alias(
        "group"
    )
    groups = sources.groupBy(group_id).agg(
        sorted_sources["source_size"].alias("sizes"),
        sorted_sources["words"].alias("words"),
    )

    def count_blocks(sizes: list[int], targets: list[int]) -> int:
        return int(Schedule(sizes, targets, *schedule_args).quotas.sum())

    quota = batched_udf(sources.sparkSession, count_blocks, "long")("sizes", "words")
    quotas = tuple(
        total for _, total in sorted(groups.select("group", quota).collect())
    )
    tasks_per_group = 1 + sum(quotas) // SLOTS_PER_TASK

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, sizes, targets, task in iter_arrow_rows(*batch.columns):
                schedule = Schedule(
                    sizes, targets, *schedule_args, group, group * group_size, quotas
                )
                for shard in range(task, schedule.shards, tasks_per_group):
                    yield pa.record_batch(schedule.slots(shard))

    tasks = groups.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(tasks_per_group - 1)))
    )
    return tasks.repartition(max(tasks_per_group * len(quotas), 1)).mapInArrow(
        generate_slots, _SLOTS_SCHEMA
    )
