"""Test that character n-gram counts do not depend on chunk boundaries."""

from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from heliofeed.llm.text import iter_ngram_counts

NGRAM_ORDERS = (2, 5)


def get_ngram_counts(texts: list[str], chunk_size: int) -> list[dict]:
    encoded = pa.array([text.encode() for text in texts], pa.binary())
    counts_per_text = iter_ngram_counts(encoded, NGRAM_ORDERS, 31, chunk_size)
    return [
        dict(zip(ngrams.tolist(), counts.tolist()))
        for ngrams, counts in counts_per_text
    ]


@given(st.lists(st.text("abÉ語 7", max_size=20), max_size=5), st.integers(1, 30))
def test_ngram_counts_match_naive_per_text_counts(texts, chunk_size):
    actual = get_ngram_counts(texts, chunk_size)
    assert actual == [get_ngram_counts([text], 100)[0] for text in texts]
    for text, counts in zip(texts, actual):
        padded = f" {text.lower().replace('7', ' ')} "
        ngrams = (
            padded[i : i + n] for n in NGRAM_ORDERS for i in range(len(padded) - n + 1)
        )
        assert sorted(counts.values()) == sorted(Counter(ngrams).values())
