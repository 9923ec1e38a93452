import random
from collections import defaultdict

import pytest

from starmart.llm import queries
from starmart.llm.lines import apply_bitmaps, build_keep_bitmaps
from starmart.plain_sql import plain_sql
from tests.builders import row_multiset
from tests.comparison import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, make_corpus_df


def brute_force_dedup_lines(
    docs: list[Doc], min_documents: int, min_length=1, keep_first=False
) -> list[tuple]:
    occurrences_by_line = defaultdict(list)
    for doc in docs:
        for position, line in enumerate((doc.text or "").split("\n")):
            occurrences_by_line[line.encode().strip().lower().decode()].append(
                (doc[:2], position)
            )
    dropped = {
        occurrence
        for key, occurrences in occurrences_by_line.items()
        if len(key) >= min_length
        and len({doc for doc, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    rows = []
    for doc in docs:
        lines = (doc.text or "").split("\n")
        kept_lines = [
            line for i, line in enumerate(lines) if (doc[:2], i) not in dropped
        ]
        text = doc.text if kept_lines == lines else "\n".join(kept_lines)
        rows.append((doc.doc_id, text, len(lines), len(lines) - len(kept_lines)))
    return rows


def collect_deduplicated_docs(docs, *settings):
    result = apply_bitmaps(docs, build_keep_bitmaps(docs, *settings))
    return row_multiset(result.select("doc_id", "text", "n_lines", "n_dropped"))


@pytest.mark.parametrize("rule", [(10, 1, False), (3, 7, True), (1, 0, True)])
def test_counts_lines_across_partitions_and_batches(spark, setting, no_broadcast, rule):
    setting("spark.sql.shuffle.partitions", "23")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(2)
    lines = [f"line {n}" for n in range(45)] + [
        "Home",
        " home\r",
        "HOME",
        "",
        "É",
        "é",
    ] * 4
    docs = [
        Doc(n, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for n in range(100)
    ]
    docs += docs[-1:] * 50
    assert collect_deduplicated_docs(
        make_corpus_df(spark, docs), *rule
    ) == row_multiset(brute_force_dedup_lines(docs, *rule))


def test_drops_lines_in_at_least_ten_distinct_docs(spark):
    docs = [Doc(n, "nine\nnine\nten") for n in range(9)] + [Doc(9, "a\n\tTEN \nb\nc")]
    bitmaps = build_keep_bitmaps(make_corpus_df(spark, docs + docs[:1])).collect()
    runs = {row.key.doc_id: list(map(tuple, row.keep)) for row in bitmaps}
    assert runs == {**dict.fromkeys(range(9), [(0, 2)]), 9: [(0, 1), (2, 2)]}


def test_fully_deduplicates_doc_with_many_lines(spark):
    docs = [Doc(1, "\n".join(f"own {n}\nmenu" for n in range(50_000))), Doc(2, "menu")]
    assert collect_deduplicated_docs(make_corpus_df(spark, docs), 2) == row_multiset(
        brute_force_dedup_lines(docs, 2)
    )


def test_handles_edge_case_rows_and_preserves_columns(odd_docs):
    assert collect_deduplicated_docs(odd_docs, 2) == row_multiset(
        brute_force_dedup_lines(EDGE_CASE_DOCS, 2)
    )
    result = apply_bitmaps(odd_docs, build_keep_bitmaps(odd_docs))
    assert result.columns == [*odd_docs.columns, "n_lines", "n_dropped"]


def test_empty_input_returns_no_rows(no_docs):
    assert not collect_deduplicated_docs(no_docs)


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.common_lines(spark, data_dir)
    assert_matches_sql(actual, plain_sql(queries.common_lines), data_dir)
