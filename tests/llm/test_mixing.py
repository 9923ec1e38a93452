from collections import Counter

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.mix_schedule import Schedule, permute_indexes, source_targets
from starmart.llm.mixing import assign_round_robin_weights, mix_sources
from tests.builders import row_multiset
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, make_corpus_df

WEIGHTS = {"big": 1, "small": 3, None: 2}
# Each word encodes its document ID and its position in the document.
DOCS = [
    Doc(n, " ".join(f"{n}:{pos}" for pos in range(1 + n * 7 % 45)), "en", source)
    for n, source in enumerate(
        ["big"] * 60 + ["small"] * 5 + [None] * 25 + ["unwanted"] * 3
    )
]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        make_corpus_df(spark, DOCS), WEIGHTS, block_words=16, shard_blocks=10
    )


def test_source_targets_redistribute_excess_above_epoch_cap():
    assert source_targets([60, 40], [1, 3], 100, 3) == [25, 75]
    assert source_targets([84, 15, 1, 0], [1, 2, 3, 1], 100, 3) == [52, 45, 3, 0]
    assert source_targets([10, 90], [1, 0], 100, 3) == [30, 0]
    assert source_targets([], [], 0, 3) == []


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1024, 1025])
def test_indexes_are_permuted(count):
    shuffled = permute_indexes(np.arange(count), count, [1])
    assert sorted(shuffled) == list(range(count))
    assert (
        count < 17
        or (shuffled != permute_indexes(np.arange(count), count, [2])).mean() > 0.7
    )


def test_shards_have_multinomial_variance_and_exact_totals():
    schedule = Schedule(
        (40_005, 9_001, 0), (20_000, 20_000, 0), 2, shard_blocks=100, seed=0
    )
    shards = [schedule.slots(shard) for shard in range(schedule.shards)]
    assert all(sorted(shard["slot"]) == list(range(100)) for shard in shards[:-1])
    assert (
        15 < np.var([(shard["source_number"] == 0).sum() for shard in shards[:-1]]) < 75
    )
    slots = {
        name: np.concatenate([shard[name] for shard in shards]) for name in shards[0]
    }
    assert np.bincount(slots["source_number"], slots["length"]).tolist() == [
        20_000,
        20_000,
    ]
    draws = list(zip(slots["source_number"], slots["epoch"], slots["block"]))
    assert len(set(draws)) == len(draws)


def test_sources_meet_targets_and_sample_documents_evenly(mix):
    rows = mix.usage().collect()
    for source in (*WEIGHTS, "unwanted"):
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        epochs = source_rows[0].target / source_rows[0].source_size
        assert all(
            np.floor(epochs) <= row.taken / row.size <= np.ceil(epochs) <= 3
            for row in source_rows
        )


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix):
    blocks = mix.blocks().collect()
    block_word_counts = Counter(word for block in blocks for word in words(block.text))
    assert block_word_counts == Counter(
        w for row in mix.documents().collect() for w in words(row.text)
    )
    sampled_counts = Counter({row.doc_id: row.taken for row in mix.usage().collect()})
    assert (
        Counter(int(word.split(b":")[0]) for word in block_word_counts.elements())
        == sampled_counts
    )
    assert all(len(words(block.text)) == block.n_words <= 16 for block in blocks)
    assert sum(block.n_words < 16 for block in blocks) <= 3 * len(WEIGHTS)
    assert sorted(10 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(
    spark, mix, setting, no_broadcast
):
    setting("spark.sql.shuffle.partitions", "3")
    reversed_df = make_corpus_df(spark, DOCS[::-1], partitions=5)
    sizes = {"block_words": 16, "shard_blocks": 10}
    assert row_multiset(
        mix_sources(reversed_df, WEIGHTS, **sizes).usage()
    ) == row_multiset(mix.usage())
    assert row_multiset(
        mix_sources(reversed_df, WEIGHTS, seed=1, **sizes).usage()
    ) != row_multiset(mix.usage())


def test_two_epochs_emit_each_non_blank_edge_case_doc_twice(odd_docs):
    weights = assign_round_robin_weights(odd_docs, 1, 2, 3)
    assert row_multiset(weights) == row_multiset(
        [("books", 1.0), ("web", 2.0), ("Émile", 3.0), (None, 1.0)]
    )
    doubled = mix_sources(odd_docs, weights, volume=2, max_epochs=2)
    expected = [
        (doc.doc_id, len(words(doc.text)), 2 * len(words(doc.text)))
        for doc in EDGE_CASE_DOCS
    ]
    assert row_multiset(
        doubled.usage().select("doc_id", "size", "taken")
    ) == row_multiset(expected)
    documents = doubled.documents()
    assert documents.columns == odd_docs.columns
    assert row_multiset(documents.select(*Doc._fields)) == row_multiset(
        [d for d in EDGE_CASE_DOCS if words(d.text)] * 2
    )


def test_mixes_more_sources_than_fit_in_one_task(spark, no_broadcast):
    sizes = [1 + n % 7 for n in range(100_003)]
    docs = [Doc(n, "word " * size, "en", f"site{n:06}") for n, size in enumerate(sizes)]
    mixed = queries.standard_mix(make_corpus_df(spark, docs))
    usage = mixed.usage().toArrow().sort_by("doc_id").to_pydict()
    targets = source_targets(
        sizes, [1 + n % 3 for n in range(len(sizes))], sum(sizes), 3
    )
    assert usage["target"] == targets
    assert usage["taken"] == list(map(round, targets))
    positions = mixed.spans.selectExpr("shard * 4096 + slot").toArrow()[0].to_pylist()
    assert sorted(positions) == list(range(len(positions)))


def test_corpus_without_words_returns_empty_mix(spark, no_docs):
    assert queries.standard_mix(no_docs).usage().collect() == []
    null_text_mix = queries.standard_mix(make_corpus_df(spark, [Doc(1, None)]))
    assert row_multiset(null_text_mix.usage()) == row_multiset(
        [(1, 0, 0, 0.0, 0, "web")]
    )
    assert null_text_mix.blocks().collect() == []


def test_query_preserves_total_word_count(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert targets["src1"] == pytest.approx(2 * targets["src0"])
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == round(target)
