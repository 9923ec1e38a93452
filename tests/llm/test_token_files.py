import io
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import queries, tokenizer
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.token_format import (
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from starmart.llm.tokenizer import Encoder, Vocabulary, encoder_for
from starmart.storage.files import MissingDataError
from tests.builders import row_multiset
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, make_corpus_df, generate_text

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x85",
    "\u00a0",
    "\u0301",
    "'s",
    "Σ",
    "İ",
    "1",
    "a",
    "<|endoftext|>",
    "\x1c",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(queries.TOKENIZER_FILE, end_id=2, by_word=True)


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    reference_tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: (
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    )


def unpack_token_ids(packed_ids: bytes, dtype: str = "<u4") -> tuple[int, ...]:
    return tuple(np.frombuffer(packed_ids, dtype).tolist())


def make_token_file(documents: list[np.ndarray]) -> bytes:
    sink = io.BytesIO()
    writer = TokenFileWriter(sink, id_bytes=2, frame_bytes=400)
    for doc_id, ids in enumerate(documents):
        writer.add(doc_id, ids.tobytes())
    writer.finish()
    return sink.getvalue()


DOCUMENTS = list(np.random.default_rng(0).integers(0, 2**16, (200, 100)).astype("<u2"))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    encoded = encoder_for(vocabulary).encode(pa.array(texts))
    assert [unpack_token_ids(ids, "<u2") for ids in encoded] == list(
        map(plain_ids, texts)
    )


def test_word_cache_eviction_preserves_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "BYTES_AT_ONCE", 500)
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", 4000)
    texts = [generate_text(seed % 7, 50) for seed in range(40)]
    encoded = Encoder(vocabulary).encode(pa.array(texts))
    assert [unpack_token_ids(ids, "<u2") for ids in encoded] == list(
        map(plain_ids, texts)
    )


def test_whitespace_sensitive_tokenizer_requires_full_text_encoding():
    with pytest.raises(ValueError, match="white space"):
        Encoder(Vocabulary.from_file("byte_bpe_50k.json", 0, by_word=True))
    byte_bpe_vocab = Vocabulary.from_file("byte_bpe_50k.json", end_id=70_000)
    (ids,) = Encoder(byte_bpe_vocab).encode(pa.array(["a  b\n"]))
    assert unpack_token_ids(ids) == (
        *Tokenizer.from_str(byte_bpe_vocab.definition).encode("a  b\n").ids,
        70_000,
    )


def test_token_file_is_valid_zstandard_stream():
    stream = zstandard.ZstdDecompressor().stream_reader(
        make_token_file(DOCUMENTS), read_across_frames=1
    )
    assert stream.read() == np.concatenate(DOCUMENTS).tobytes()


def test_single_document_lookup_reads_one_frame():
    class CountingBytesIO(io.BytesIO):
        fetched = 0

        def read(self, size):
            self.fetched += size
            return super().read(size)

    source = CountingBytesIO(make_token_file(DOCUMENTS))
    reader = TokenFileReader(source, len(source.getvalue()))
    source.fetched = 0
    assert (reader.ids(131) == DOCUMENTS[131]).all()
    assert source.fetched < 450


def test_corruption_is_detected_and_intact_frames_stay_readable():
    content = bytearray(make_token_file(DOCUMENTS))
    content[50] ^= 1
    last_data_frame_checksum_offset = -9 - 12 - 1
    content[last_data_frame_checksum_offset] ^= 1
    reader = TokenFileReader(io.BytesIO(content), len(content))
    for position in (0, 199):
        with pytest.raises(CorruptTokenFileError):
            reader.ids(position)
    assert (reader.ids(2) == DOCUMENTS[2]).all()
    for size in (0, len(content) - 1):
        with pytest.raises(CorruptTokenFileError):
            TokenFileReader(io.BytesIO(content[:size]), size)


def test_edge_case_docs_round_trip_in_doc_id_order(
    odd_docs, folder, vocabulary, plain_ids
):
    write_token_files(
        odd_docs, folder / "a b%", vocabulary, frame_bytes=64, file_tokens=200
    )
    rows = sorted(
        read_token_files(folder / "a b%").collect(), key=lambda row: row.start
    )
    result = [(row.doc_id, unpack_token_ids(row.ids)) for row in rows]
    assert row_multiset(result) == row_multiset(
        [(doc.doc_id, plain_ids(doc.text)) for doc in EDGE_CASE_DOCS]
    )
    non_null_ids = sorted(
        doc.doc_id for doc in EDGE_CASE_DOCS if doc.doc_id is not None
    )
    assert [row.doc_id for row in rows] == [*non_null_ids, None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(ids) for _, ids in result),
    ][:-1]
    assert len({row.file for row in rows}) > 2


def test_lookup_by_doc_id_skips_unrelated_files(
    spark, table, folder, vocabulary, plain_ids
):
    docs = make_corpus_df(spark, [Doc(n, generate_text(n, 40)) for n in range(60)])
    write_token_files(docs, folder, vocabulary, file_tokens=1000)
    rows_by_id = {row.doc_id: row for row in read_token_files(folder).collect()}
    for name in {row.file for row in rows_by_id.values()} - {
        rows_by_id[n].file for n in (0, 41)
    }:
        Path(folder.path, name).write_bytes(b"damaged for the test")
    result = read_token_files(
        folder, table("doc_id long", (41,), (0,), (41,), (999,), (None,))
    )
    assert sorted(result.collect()) == [rows_by_id[0], rows_by_id[41]]
    with pytest.raises(Exception, match="seek table"):
        read_token_files(folder).collect()


def test_token_store_is_write_once_and_may_be_empty(no_docs, folder, vocabulary):
    with pytest.raises(MissingDataError):
        read_token_files(folder)
    write_token_files(no_docs, folder, vocabulary)
    assert read_token_files(folder).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, folder, vocabulary)


def test_query_matches_reference_tokenizer(spark, data_root, plain_ids, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").sort_by("doc_id")
    ids = [np.array(plain_ids(text), "<u4") for text in docs["text"].to_pylist()]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        docs["doc_id"].to_pylist(), offsets, map(len, ids), map(zlib.crc32, ids)
    )
    assert row_multiset(
        queries.token_ids(spark, str(data_root / "sf0.001"))
    ) == row_multiset(list(expected))


def test_empty_texts_respect_max_documents_per_file(spark, folder, vocabulary):
    docs = make_corpus_df(spark, [Doc(n, "") for n in range(100)])
    write_token_files(docs, folder, vocabulary, file_documents=7)
    rows = read_token_files(folder).collect()
    assert max(Counter(row.file for row in rows).values()) == 7
    assert sorted((row.doc_id, row.start) for row in rows) == [
        (n, n) for n in range(100)
    ]
