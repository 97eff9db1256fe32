"""Text normalisation and shingling for matching that ignores case, punctuation and whitespace."""

import re
import unicodedata
import zlib
from collections.abc import Iterable

import numpy as np

# Non-ASCII Unicode ranges for punctuation, symbols and emoji.
_UNICODE_SYMBOLS = re.compile(
    r"[\x80-\xbf\xd7\xf7\u2000-\u2bff\u2e00-\u2e7f\u3000-\u303f\U0001f000-\U0001faff]"
)
_FOLD_ASCII = bytes(
    byte if byte > 0x7F else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normalize_text(text: str) -> bytes:
    """Case-fold ``text``, replace non-word characters with spaces and encode it as UTF-8."""
    if not text.isascii():
        text = _UNICODE_SYMBOLS.sub(" ", unicodedata.normalize("NFKC", text).casefold())
    return text.encode().translate(_FOLD_ASCII)


def shingles(words: list[bytes], length: int) -> Iterable[tuple[bytes, ...]]:
    """Return all n-grams of ``length`` words. Shorter input gives one shingle, or none if empty."""
    return zip(*(words[offset:] for offset in range(min(length, len(words)))))


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Return a 32-bit hash for each shingle produced by :func:`shingles`."""
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    length = max(min(length, len(words)), 1)
    combined_hashes = np.zeros(len(words) - length + 1, np.uint64)
    for offset in range(length):
        combined_hashes = (
            combined_hashes + word_hashes[offset : offset + len(combined_hashes)]
        ) * _ODD_MULTIPLIER
    return (combined_hashes >> np.uint64(32)).astype(np.uint32)
