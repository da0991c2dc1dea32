"""Exact token counts for every prefix of a text, for byte-level BPE tokenizers.

Truncating a text changes how its end is tokenized, so counting the tokens before the cutoff is not
exact. However, the encoding of a prefix is always the encoding of a shorter prefix plus one token:
the only token ending there that forms a valid BPE pair with the preceding token (van Antwerpen and
Neubeck, 2024; Berglund and van der Merwe, 2023). A single pass therefore computes
``count[i] = count[i - length] + 1``.

The counts are delta-encoded in ``prefix_steps``: one signed byte per character, holding the change
in token count when that character is appended. Later queries do not need the tokenizer.
"""

import json
import re
from array import array
from functools import cached_property
from itertools import accumulate
from operator import sub

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from barolake.llm.frames import annotate
from barolake.llm.vocabulary import LATIN_LETTERS, BoundedCache, to_byte_level

# No token spans a word and the whitespace after it. Python treats the separators U+001C to U+001F
# as whitespace, but the tokenizer does not.
_CHUNK = re.compile(r"\s*+\S++(?:[\x1c-\x1f]\s*+\S*+)*+|\s+")
_PLAIN_WORD = re.compile(f"( ?[{LATIN_LETTERS}]+)([.,]?)")
# Maximum length of an incomplete contraction, such as 'll without its last character.
_UNSTABLE_TAIL_LENGTH = 2


def count_prefix_tokens(docs: DataFrame, tokenizer_json: str, budget: int) -> DataFrame:
    """Add ``prefix_steps``, ``n_tokens`` and ``chars_in_budget``, without a shuffle.

    ``tokenizer_json`` is the content of a tokenizer file. ``chars_in_budget`` is the length of the
    longest prefix with at most ``budget`` tokens. No special tokens are added, but each one in the
    text counts as a single token. Null and empty texts have zero tokens. Rows are counted
    independently.
    """
    counter_broadcast = docs.sparkSession.sparkContext.broadcast(
        PrefixCounter(tokenizer_json)
    )

    def count_batch(texts: list[bytes]) -> list:
        steps = [
            counter_broadcast.value.steps(text.decode(errors="replace"))
            for text in texts
        ]
        tables = list(map(prefix_table, steps))
        chars_in_budget = [
            _longest_prefix_within_budget(table, budget) for table in tables
        ]
        return [steps, [table[-1] for table in tables], chars_in_budget]

    return annotate(
        docs, count_batch, "prefix_steps binary, n_tokens long, chars_in_budget long"
    )


def truncate_to_budget(counts_df: DataFrame, budget: int) -> DataFrame:
    """Truncate each text to its longest prefix with at most ``budget`` tokens.

    Expects the output of :func:`count_prefix_tokens` and uses the stored counts without
    retokenizing. ``prefix_steps`` is truncated too, so the result can be truncated again.
    """

    def truncate_batch(_texts: list[bytes], prefix_steps) -> list:
        steps = [
            row[: _longest_prefix_within_budget(prefix_table(row), budget)]
            for row in prefix_steps.to_pylist()
        ]
        return [steps, [prefix_table(row)[-1] for row in steps], list(map(len, steps))]

    schema = "prefix_steps binary, n_tokens long, chars_in_budget long"
    truncated_df = annotate(counts_df, truncate_batch, schema, "prefix_steps")
    return truncated_df.withColumn("text", expr("left(text, int(chars_in_budget))"))


def prefix_table(steps: bytes) -> np.ndarray:
    """Decode the deltas into token counts for prefixes of 0, 1, 2, ... characters."""
    return np.cumsum(np.frombuffer(b"\0" + steps, np.int8), dtype=np.int64)


def _longest_prefix_within_budget(table: np.ndarray, budget: int) -> int:
    """Return the length of the longest prefix with at most ``budget`` tokens.

    Counts are not monotonic (completing a word can lower them), so this takes the last match.
    """
    return np.flatnonzero(table <= max(budget, 0))[-1]


class PrefixCounter:
    """Counts prefix tokens for one tokenizer by dynamic programming, caching deltas per word."""

    def __init__(self, tokenizer_json: str, remembered_words: int = 600_000):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        has_standard_split = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        has_boundary_options = any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        components = (
            config["model"]["type"],
            pre_tokenizer.get("type"),
            config["normalizer"],
        )
        if (
            components != ("BPE", "ByteLevel", None)
            or not has_standard_split
            or has_boundary_options
        ):
            raise ValueError("Prefix counts need a plain byte-level BPE tokenizer")
        self._json = tokenizer_json
        self._remembered_words = remembered_words
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)

    @cached_property
    def _tokens(self) -> frozenset[str]:
        return frozenset(self._tokenizer.get_vocab())

    @cached_property
    def _chunks(self) -> BoundedCache:
        return BoundedCache(self._chunk_steps, self._remembered_words)

    @cached_property
    def _pairs(self) -> BoundedCache:
        return BoundedCache(self._stay_apart, self._remembered_words // 2)

    def steps(self, text: str) -> bytes:
        """Return the change in prefix token count at each character, as signed bytes."""
        parts, offset = [], 0
        for special_match in self._special.finditer(text):
            # A special token is tokenized as ordinary text until its last character is appended.
            partial_steps = self._ordinary_steps(text[offset : special_match.end() - 1])
            table = prefix_table(partial_steps)
            parts += [
                partial_steps,
                array("b", [table[special_match.start() - offset] + 1 - table[-1]]),
            ]
            offset = special_match.end()
        return b"".join([*parts, self._ordinary_steps(text[offset:])])

    def _ordinary_steps(self, text: str) -> bytes:
        return b"".join(map(self._chunks.__getitem__, _CHUNK.findall(text)))

    def _chunk_steps(self, chunk: str) -> bytes:
        word_match = _PLAIN_WORD.fullmatch(chunk)
        if word_match and word_match[2]:
            return self._chunks[word_match[1]] + b"\1"
        counts = self._piece_counts(chunk) if word_match else self._mixed_counts(chunk)
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def _mixed_counts(self, chunk: str) -> list[int]:
        """Return prefix token counts for a chunk that the pre-tokenizer splits into pieces.

        A prefix that ends early in a piece may be split differently from the full chunk, for example
        mid-contraction or at the last space in a run. Its last two pieces are then pre-tokenized again.
        """
        counts, prev_piece, prev_base_count, base_count = [0], "", 0, 0
        for piece in self._pieces(chunk):
            piece_counts = self._piece_counts(piece)
            new_counts = [base_count + count for count in piece_counts[1:]]
            if piece[0] == "'" or (piece[0].isspace() and prev_piece):
                for length in range(1, min(len(piece), _UNSTABLE_TAIL_LENGTH) + 1):
                    tail_tables = map(
                        self._piece_counts, self._pieces(prev_piece + piece[:length])
                    )
                    new_counts[length - 1] = prev_base_count + sum(
                        table[-1] for table in tail_tables
                    )
            counts += new_counts
            prev_piece, prev_base_count, base_count = (
                piece,
                base_count,
                base_count + piece_counts[-1],
            )
        return counts

    def _pieces(self, text: str) -> list[str]:
        pre_tokens = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:stop] for _, (start, stop) in pre_tokens]

    def _piece_counts(self, piece: str) -> list[int]:
        """Return a piece's per-character prefix token counts, using the byte-level recurrence."""
        byte_level = to_byte_level(piece)
        is_valid_pair = self._pairs
        last_token, counts = [""], [0]
        for stop in range(1, len(byte_level) + 1):
            start = stop - 1
            while not is_valid_pair[last_token[start], token := byte_level[start:stop]]:
                start -= 1
            last_token.append(token)
            counts.append(counts[start] + 1)
        if len(byte_level) == len(piece):
            return counts
        return [
            counts[offset]
            for offset in accumulate(map(len, map(str.encode, piece)), initial=0)
        ]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE encodes the concatenated pair back into the same tokens.

        The first token is empty at the start of a piece.
        """
        if pair[1] not in self._tokens:
            return False
        encoded = [
            token.value for token in self._tokenizer.model.tokenize("".join(pair))
        ]
        return encoded == [token for token in pair if token]
