import numpy as np

from starmart.llm import language, quality, text
from tests.llm.corpora import EDGE_CASE_DOCS, generate_text


def test_word_hashes_ignore_case_unicode_form_and_position():
    expected = text.word_hashes("strasse école fi 12")
    assert (text.word_hashes("...Straße,\nE\u0301COLE ﬁ! １２") == expected).all()
    assert len(set(text.word_hashes("ab ba a aa b").tolist())) == 5
    assert len(text.word_hashes(None)) == len(text.word_hashes(" - ")) == 0


def test_chunking_long_text_preserves_features(monkeypatch):
    def compute_features() -> list[np.ndarray]:
        return [
            text.word_hashes(long_text),
            *language._ngram_counts(long_text),
            *quality._extract_features(long_text),
        ]

    long_text = f"{generate_text(1, 300)} 1 2 3 4 5 6 7 8 9 {EDGE_CASE_DOCS[4].text} ΟΔΟΣ \u0301x {'y' * 50}"
    unchunked_features = compute_features()
    monkeypatch.setattr(text, "PIECE_CHARS", 7)
    assert "".join(text.chunk_text(long_text)) == long_text
    assert max(map(len, text.chunk_text(long_text))) < 60
    assert all(map(np.array_equal, compute_features(), unchunked_features))
