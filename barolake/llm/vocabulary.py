"""Tokenizer file loading, and a bounded cache of the words that a task has already encoded."""

import os
import weakref
from pathlib import Path
from types import MethodType

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to code
# points starting at U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_REMAPPED_CODE_POINTS = {
    byte: 0x100 + i for i, byte in enumerate(sorted({*range(0x100)} - _PRINTABLE))
}
_BYTE_TO_UNICODE = "".join(
    chr(_REMAPPED_CODE_POINTS.get(byte, byte)) for byte in range(0x100)
)

# Letters that are stable across Unicode versions and unaffected by Unicode normalisation.
LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"

_MAX_KEY_LENGTH = 64


def read_tokenizer(filename: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(folder, filename).read_text("utf-8")


def to_byte_level(text: str) -> str:
    """Convert ``text`` to its byte-level representation, with one character per UTF-8 byte."""
    return text.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


class BoundedCache(dict):
    """Cache of a method's results for up to ``capacity`` short keys; a hit runs no Python code.

    When full, it evicts the newest quarter of its entries, as frequent words tend to appear first.
    """

    def __init__(self, method: MethodType, capacity: int):
        # A weak reference avoids a cycle, so cache and owner are freed once a worker's job ends.
        self._compute = MethodType(method.__func__, weakref.proxy(method.__self__))
        self._capacity = capacity

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 4 + 1):
                self.popitem()
        if len(key) <= _MAX_KEY_LENGTH:
            self[key] = value
        return value
