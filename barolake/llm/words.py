"""Vectorised tokenization of text batches into flat arrays, avoiding per-word Python loops."""

import re
import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from barolake.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    expand_ranges,
    mix64,
    offsets_of,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# In UTF-8: the typographic spaces, dashes and quotes U+2000 to U+203F, no-break space, ¡ « » ¿.
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xe2\x80[\x80-\xbf]|\xc2[\xa0\xa1\xab\xbb\xbf]")


def normalize_text(text: bytes) -> bytes:
    """Lowercase UTF-8 text and replace punctuation with spaces."""
    if text.isascii():
        return text.lower().translate(_PUNCTUATION_TO_SPACE)
    lowered = text.decode(errors="replace").lower().encode()
    return _MULTIBYTE_PUNCTUATION.sub(b" ", lowered).translate(_PUNCTUATION_TO_SPACE)


class WordSpans:
    """Byte spans of words in UTF-8 texts, split on ASCII whitespace and indexed across the batch.

    Text ``t`` contains the words with indices in ``range(first[t], first[t + 1])``, and word ``w``
    is ``data[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.lengths = self.ends - self.starts
        self.first = np.searchsorted(
            self.starts, offsets_of([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        range_idx, chunk_idx = expand_ranges(
            np.ones_like(long_words), (self.lengths[long_words] + 7) // 8
        )
        word_idx = long_words[range_idx]
        byte_offsets = 8 * chunk_idx
        tail_chunks = chunks[self.starts[word_idx] + byte_offsets]
        tail_chunks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_idx] - byte_offsets, 8)
        ]
        np.add.at(
            hashes,
            word_idx,
            mix64(tail_chunks + chunk_idx.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return combine_hashes(hashes, self.lengths)

    def ngram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word; invalid where fewer than ``n`` words remain."""
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        return combine_hashes(
            *(padded[offset : offset + len(self)] for offset in range(n))
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each n-gram that lies within one text."""
        starts = np.flatnonzero(self.remaining >= n)
        return starts, self.ngram_hashes(n)[starts]

    def repeated_ngrams(self, n: int) -> np.ndarray:
        """Return the starting word index of each n-gram that occurs more than once in its text."""
        starts, hashes = self.ngrams(n)
        keys = hashes + self.text_of[starts].astype(np.uint64)
        order = np.argsort(keys)
        equals_next = np.diff(keys[order]) == 0
        is_repeated = np.zeros(len(keys), bool)
        is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = (
            True
        )
        return starts[is_repeated]

    def count_by_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words per text; ``selection`` is an index array or a boolean mask."""
        return np.bincount(self.text_of[selection], minlength=len(self.counts))

    def joined(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[bytes, np.ndarray]:
        """Concatenate the selected words, each followed by a space; return bytes and offsets."""
        starts = self.starts[selection]
        ends = self.ends[selection]
        buffer = self.data.copy()
        toggles = np.zeros(len(self.data), bool)
        buffer[ends] = 0x20
        toggles[starts] = True
        toggles[ends + 1] ^= True
        return buffer[np.logical_xor.accumulate(toggles)].tobytes(), offsets_of(
            ends - starts + 1
        )
