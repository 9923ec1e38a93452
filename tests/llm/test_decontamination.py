import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.llm import queries
from starmart.llm.bm25 import Bm25Index
from starmart.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from starmart.storage.scratch import get_checkpoint_dir
from tests.builders import row_multiset
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, make_corpus_df, generate_text

# The benchmark items in this file are synthetic.
QUESTION = generate_text(100, 24)
ANSWER = generate_text(101, 6) + " straße"
ITEM = f"{QUESTION} {ANSWER}"
ITEM_COLUMNS = "item_id long, question string, answer string"


def leaks_by_doc(docs, items, settings=LeakSettings()) -> dict[int, list]:
    return {
        row.doc_id: row.leaks for row in find_leaks(docs, items, settings).collect()
    }


def compute_reference_weights(items: list[np.ndarray]) -> list[dict[int, float]]:
    doc_freq = Counter(term for item in items for term in set(item.tolist()))
    mean_length = np.mean([len(item) for item in items])

    def bm25_weight(term: int, tf: int, length: int) -> float:
        idf = math.log(1 + (len(items) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean_length))

    return [
        {
            term: bm25_weight(term, tf, len(item))
            for term, tf in Counter(item.tolist()).items()
        }
        for item in items
    ]


@pytest.mark.parametrize("block_postings", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.05, 0.31, 0.7])
def test_wand_matches_exhaustive_scoring(block_postings, threshold):
    rng = np.random.default_rng(4)
    items = [rng.zipf(1.4, rng.integers(1, 30)).astype(np.uint64) for _ in range(300)]
    index = Bm25Index(items, block_postings)
    weights = compute_reference_weights(items)
    for _ in range(15):
        query = np.unique(rng.zipf(1.3, 40)).astype(np.uint64)
        scores = [
            sum(w.get(term, 0) for term in query.tolist()) / sum(w.values())
            for w in weights
        ]
        expected = {
            item: score for item, score in enumerate(scores) if score >= threshold
        }
        terms = index.terms(query)
        assert dict(index.search(terms[terms >= 0], threshold)) == pytest.approx(
            expected
        )


def test_detects_full_item_at_any_offset(spark, table):
    docs = [
        Doc(n, f"{generate_text(n, n)} {ITEM} {generate_text(-n, n % 3 * 50)}")
        for n in range(120)
    ]
    docs.append(Doc(120, f"{generate_text(0, 80_000)} {ITEM}"))
    actual = leaks_by_doc(
        make_corpus_df(spark, docs), table(ITEM_COLUMNS, (7, QUESTION, ANSWER))
    )
    assert [list(map(tuple, leaks)) for leaks in actual.values()] == [
        [(7, 1.0, 1.0, 1.0)]
    ] * 121


def test_detects_modified_copies_and_ignores_incidental_overlap(spark, table):
    words = ITEM.split()
    trigrams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    texts = {
        "shouted": ",\n".join(words).upper(),
        "edited": " ".join(
            "other" if i % 8 == 4 else word for i, word in enumerate(words)
        ),
        "question alone": QUESTION,
        "short answer alone": ANSWER,
        "half the question": " ".join(words[:12]),
        "thirteen words": " ".join(words[5:18]),
        "same words": " ".join(reversed(words)),
        "scattered": " ".join(
            f"{trigram} {generate_text(i, 9)}" for i, trigram in enumerate(trigrams)
        ),
    }
    docs = make_corpus_df(
        spark,
        [
            Doc(n, f"{generate_text(n, 9)} {text}")
            for n, text in enumerate(texts.values())
        ],
    )
    actual = leaks_by_doc(docs, table(ITEM_COLUMNS, (1, QUESTION, ANSWER)))
    leak_by_case = {name: actual[n][0] for n, name in enumerate(texts) if actual[n]}
    assert set(leak_by_case) == {
        "shouted",
        "edited",
        "question alone",
        "thirteen words",
    }
    assert leak_by_case["shouted"][2:] == (1.0, 1.0)
    assert leak_by_case["question alone"][2:] == (1.0, 0.0)


def excerpt(text: str, start: int, num_words: int) -> str:
    return " ".join(text.split()[start : start + num_words])


def test_detects_short_excerpts_of_long_item(spark, table):
    question = generate_text(200, 370)
    answer = generate_text(201, 30)
    edited = " ".join(
        "other" if i % 5 == 4 else word for i, word in enumerate(answer.split())
    )
    contaminated = [
        excerpt(question, 90, 13),
        excerpt(question, 200, 55),
        answer,
        edited,
    ]
    texts = [*contaminated, excerpt(question, 90, 12), excerpt(answer, 0, 12)]
    docs = [
        Doc(n, f"{generate_text(n, 590)} {text} {generate_text(n + 9, 40)}")
        for n, text in enumerate(texts)
    ]
    actual = leaks_by_doc(
        make_corpus_df(spark, docs), table(ITEM_COLUMNS, (1, question, answer))
    )
    assert [len(actual[n]) for n in range(6)] == [1, 1, 1, 1, 0, 0]
    assert tuple(actual[0][0]) == pytest.approx((1, 11 / 398, 13 / 370, 0))
    assert tuple(actual[2][0]) == pytest.approx((1, 28 / 398, 0, 1))


def test_scattered_matches_do_not_mask_exact_quote(spark, table):
    item = generate_text(200, 60)
    scattered = f"{excerpt(item, 0, 9)} other {excerpt(item, 15, 9)}"
    docs = make_corpus_df(
        spark, [Doc(0, f"{excerpt(item, 40, 13)} {generate_text(1, 100)} {scattered}")]
    )
    actual = leaks_by_doc(docs, table("item_id long, text string", (1, item)))
    assert [leak.answer_overlap for leak in actual[0]] == [13 / 30]


def test_threshold_preserves_recall_with_common_and_repeated_terms(spark, table):
    rng = np.random.default_rng(5)
    phrases = [generate_text(n, 3 + n % 9) for n in range(40)]
    parts = [" ".join(rng.choice(phrases, rng.integers(1, 30))) for _ in range(40)]
    items = table(ITEM_COLUMNS, *zip(range(20), parts[:20], parts[20:]))
    texts = [" ".join(rng.choice(phrases, rng.integers(1, 6))) for _ in range(100)]
    docs = make_corpus_df(spark, [Doc(n, text) for n, text in enumerate(texts)])
    expected = leaks_by_doc(docs, items, LeakSettings(threshold=1e-9))
    assert any(expected.values()) and not all(expected.values())
    assert leaks_by_doc(docs, items) == expected


def test_sharded_index_matches_single_index(spark, table):
    items = table(
        "item_id long, text string", *((n, generate_text(n, 20)) for n in range(30))
    )
    docs = make_corpus_df(
        spark,
        [
            Doc(n, f"{generate_text(n + 1, 20)} {generate_text(n, 20)}")
            for n in range(40)
        ],
    )
    unsharded = leaks_by_doc(docs, items)
    assert [leak.item_id for leak in unsharded[3]] == [3, 4]
    assert leaks_by_doc(docs, items, LeakSettings(index_bytes=1500)) == unsharded


def test_sharded_index_preserves_partial_match_scores(spark, table):
    texts = [
        f"{generate_text(500 + n % 3, 6)} {generate_text(n, 14 + n * n // 2)}"
        for n in range(20)
    ]
    items = table("item_id long, text string", *enumerate([*texts, "too short", None]))
    quotes = (
        f"{excerpt(text, 2, 14)} {generate_text(99, 260)} {excerpt(text, 16, 4)}"
        for text in texts
    )
    docs = make_corpus_df(
        spark,
        [
            Doc(n, f"{generate_text(98, 17 * n)} {text}")
            for n, text in enumerate(quotes)
        ],
    )
    unsharded = leaks_by_doc(docs, items)
    assert all(
        unsharded[n][0].item_id == n and unsharded[n][0].score < 1 for n in range(20)
    )
    assert leaks_by_doc(docs, items, LeakSettings(index_bytes=3500)) == unsharded


def test_sharding_preserves_edge_case_rows_without_checkpointing_text(
    spark, odd_docs, table, no_broadcast
):
    items = table(
        "item_id long, text string", *((n, generate_text(n, 30)) for n in range(7, 13))
    )
    unsharded = find_leaks(odd_docs, items)
    bytes_before = get_checkpoint_dir(spark).size_in_bytes()
    sharded = find_leaks(odd_docs, items, LeakSettings(index_bytes=500))
    bytes_written = get_checkpoint_dir(spark).size_in_bytes() - bytes_before
    assert bytes_written < sum(len(doc.text or "") for doc in EDGE_CASE_DOCS) / 10
    assert sharded.dtypes == unsharded.dtypes
    assert sorted(map(repr, sharded.collect())) == sorted(
        map(repr, unsharded.collect())
    )


def test_handles_edge_case_docs_and_items(odd_docs, table):
    leaked_text = generate_text(7, 30)
    edge_case_items = [
        (1, None, None),
        (2, "", "One"),
        (3, leaked_text, None),
        (3, leaked_text, None),
    ]
    items = table(ITEM_COLUMNS, *edge_case_items, (None, None, generate_text(9, 30)))
    actual = find_leaks(odd_docs, items).filter("size(leaks) > 0").collect()
    assert row_multiset([(row.doc_id, *row.leaks) for row in actual]) == row_multiset(
        [(doc_id, (3, 1.0, 1.0, None)) for doc_id in (7, 7, -(2**62))]
        + [(None, (None, 1.0, None, 1.0))]
    )
    decontaminated = drop_contaminated(odd_docs, items)
    expected = [
        doc
        for doc in EDGE_CASE_DOCS
        if doc.text not in (leaked_text, generate_text(9, 30))
    ]
    assert decontaminated.columns == odd_docs.columns
    assert row_multiset(decontaminated.select(*Doc._fields)) == row_multiset(expected)


@pytest.mark.parametrize(
    "item",
    [
        "小明用3个篮子装了十二个苹果和八个橘子，每个篮子里有几个苹果？四个",
        "たろうはスーパーでりんごをいくつかいましたか。みっつです",
        "แม่ค้าขายมะม่วงได้กี่ผลในตอนเช้า",
    ],
    ids=["Chinese", "Japanese", "Thai"],
)
def test_detects_leaks_in_languages_without_spaces(spark, table, item):
    texts = [
        item,
        f"前面的话{item}后面的话",
        f"{item[:11]}\n{item[11:]}",
        item[:4],
        item[::-1],
    ]
    docs = make_corpus_df(spark, [Doc(n, text) for n, text in enumerate(texts)])
    actual = leaks_by_doc(docs, table("item_id long, text string", (1, item)))
    assert [list(map(tuple, actual[n])) for n in range(5)] == [
        [(1, 1.0, 1.0, 1.0)]
    ] * 3 + [[]] * 2


@pytest.mark.parametrize("index_bytes", [100, 2**20])
def test_logs_items_below_min_length(no_docs, table, caplog, index_bytes):
    items = table(
        "item_id long, text string", (1, ITEM), (2, "just four short words"), (3, None)
    )
    find_leaks(no_docs, items.filter("item_id = 1"))
    assert "benchmark items" not in caplog.text
    find_leaks(no_docs, items, LeakSettings(index_bytes=index_bytes))
    assert caplog.text.count("2 of 3 benchmark items have under 5 words") == 1


def test_empty_inputs_produce_no_leaks(odd_docs, no_docs, table):
    assert drop_contaminated(odd_docs, table(ITEM_COLUMNS)).count() == len(
        EDGE_CASE_DOCS
    )
    assert leaks_by_doc(no_docs, table(ITEM_COLUMNS, (1, QUESTION, ANSWER))) == {}


def test_query_flags_docs_containing_benchmark_items(spark, data_dir):
    def read_normalized(name: str) -> list[tuple[int, str]]:
        ids, texts, *_ = (
            pq.read_table(f"{data_dir}/{name}.parquet").to_pydict().values()
        )
        return [
            (n, " ".join(re.findall(r"\w+", text.casefold())))
            for n, text in zip(ids, texts)
        ]

    items = [item for _, item in read_normalized("benchmark")]
    expected = [
        (n, sum(item in text for item in items))
        for n, text in read_normalized("documents")
    ]
    actual = queries.benchmark_leaks(spark, data_dir).collect()
    assert row_multiset([(row.doc_id, row.n_items) for row in actual]) == row_multiset(
        expected
    )
    assert {(row.contaminated, row.n_items > 0) for row in actual} == {
        (True, True),
        (False, False),
    }
