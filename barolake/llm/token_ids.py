"""Encode texts as token ids, packed as little-endian unsigned 32-bit integers."""

import re
import struct
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

from barolake.llm.vocabulary import LATIN_LETTERS, BoundedCache, to_byte_level

ID_BYTES = 4

_LETTERS = re.compile(f"[{LATIN_LETTERS}]+")
# The marks group matches only punctuation that cannot start a contraction or a special token.
_PLAIN_WORD = f'^(?P<letters>{_LETTERS.pattern})(?P<marks>[.,;:!?")*#$%&]*)$'
_PROBE_TEXT = "Über  the Hill, it's 12\tmiles.\n\nÉté, (naïve) año!? end "


def pack_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenEncoder:
    """Encodes texts exactly as a ``tokenizers`` file specifies, without adding special tokens.

    A byte-level tokenizer that drops whitespace and lowercases its input encodes each word
    independently. For these tokenizers, each distinct word is encoded once and cached, regardless
    of case or trailing punctuation, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = 690_000):
        self._json = tokenizer_json
        self._remembered_words = remembered_words

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _words(self) -> BoundedCache:
        return BoundedCache(self._encode_word, self._remembered_words)

    @cached_property
    def _word_by_word(self) -> bool:
        return self._encode_words([_PROBE_TEXT]) == [self._encode_whole(_PROBE_TEXT)]

    def encode(self, text: bytes) -> bytes:
        """Encode a UTF-8 text as packed token ids."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode a batch of UTF-8 texts as packed token ids. Larger batches cost less per word."""
        decoded = [text.decode(errors="replace") for text in texts]
        if self._word_by_word:
            return self._encode_words(decoded)
        return list(map(self._encode_whole, decoded))

    def _encode_whole(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = word_lists.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(words.dictionary, _PLAIN_WORD).flatten()
        parts = pc.coalesce(
            pc.utf8_lower(letters), words.dictionary
        ), punctuation.fill_null("")
        separator = pa.scalar(b"", pa.large_binary())
        ids = pc.binary_join_element_wise(*map(self._look_up, parts), separator).take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), separator
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        ids = map(
            self._words.__getitem__,
            dict_encoded.dictionary.to_numpy(zero_copy_only=False),
        )
        return pa.array(list(ids), pa.large_binary()).take(dict_encoded.indices)

    def _encode_word(self, word: str) -> bytes:
        """Encode one word. A word containing only Latin letters must already be lowercase."""
        if not _LETTERS.fullmatch(word):
            return self._encode_whole(word)
        byte_level = word if word.isascii() else to_byte_level(word)
        return pack_ids([token.id for token in self._model.tokenize(byte_level)])
