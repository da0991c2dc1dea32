"""Tests that the vectorized word kernels match plain Python on arbitrary bytes."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barolake.llm.words import WordSpans, normalize_text

FRAGMENTS = [
    b"a",
    b"b",
    b"abcdefgh",
    b"\0",
    "é".encode(),
    b" ",
    b"\n",
    b"\x0b",
    b"\x1f",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(b"".join), max_size=5
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = WordSpans(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert words.joined()[0] == b"".join(word + b" " for word in expected)
    hashes = words.hashes.tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_repeated_ngrams_are_detected_per_text(texts, size):
    def count_repeated_ngrams(text: bytes) -> int:
        tokens = text.split()
        ngram_counts = Counter(
            tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)
        )
        return sum(count for count in ngram_counts.values() if count > 1)

    words = WordSpans(texts)
    assert words.count_by_text(words.repeated_ngrams(size)).tolist() == list(
        map(count_repeated_ngrams, texts)
    )


def test_joins_only_selected_words():
    joined, offsets = WordSpans([b"a  bb\nc", b"", b"dd e"]).joined(
        np.array([0, 1, 1, 1, 0], bool)
    )
    assert (joined, offsets.tolist()) == (b"bb c dd ", [0, 3, 5, 8])


def test_normalize_text_lowercases_and_strips_punctuation():
    assert normalize_text("“ÉTÉ”—it's HOT!".encode()).decode().split() == [
        "été",
        "it",
        "s",
        "hot",
    ]
