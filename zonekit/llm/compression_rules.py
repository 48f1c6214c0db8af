"""Quality rules from word statistics and compression bands.

Repetitive text compresses far better than prose and random text far worse.
Each text is compressed whole and in fixed chunks with zstandard, its letters
as one byte each whatever their script; its ratios must lie in the band set for
its length.  Word rules reject very short texts
and texts made of repeated passages before the bands are consulted.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column

from zonekit.llm.columns import arrow_column

MIN_WORDS = 50
#: Highest share, in percent, of words inside repeated three-word windows.
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
LEVEL = 3
CHUNK_BYTES = 4096
#: Most chunks, in percent, that may lie outside the chunk band.
MAX_ODD_CHUNK_PERCENT = 50
#: (bytes from which it holds, lowest ratio, highest ratio) of original to compressed size.
#: The bands are wide: prose and source code lie inside, clearly random or repetitive texts outside.
BANDS = ((0, 1.05, 2.8), (1_000, 1.3, 4.0), (4_000, 1.5, 5.2), (16_000, 1.6, 5.6), (64_000, 1.6, 6.0))
CHUNK_BAND = (1.3, 5.2)
#: First character of the scripts with thousands of signs; those before it are alphabets and syllabaries.
LARGE_SCRIPTS = 0x2E80

_FIELDS = [
    ("n_words", pa.int64()),
    ("word_chars", pa.int64()),
    ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()),
    ("ratio", pa.float64()),
    ("odd_chunks", pa.int32()),
    ("n_chunks", pa.int32()),
    ("base_failed", pa.bool_()),
    ("kept", pa.bool_()),
]


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur twice or more."""
    n = len(words)
    if n < 4:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    windows = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]
    windows = windows * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = counts[which] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= starts
    return int(covered.sum())


def repeated_lines(raw: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def script_free(text: str) -> bytes:
    """The text with one byte for each letter of any alphabet, and three for signs of larger scripts.

    UTF-8 takes two or three bytes for a letter outside ASCII, most of them the same
    throughout a text, so its compression ratio would depend on the script.
    """
    if text.isascii():
        return text.encode()
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    large = codes >= LARGE_SCRIPTS
    letters = np.where(codes < 0x80, codes, codes & 0x7F | 0x80)
    table = np.stack([np.where(large, codes >> 12 | 0xE0, letters), codes >> 6 & 0x3F | 0x80, codes & 0x3F | 0x80], axis=1)
    used = np.stack([np.ones_like(large), large, large], axis=1)
    return table.astype(np.uint8)[used].tobytes()


def text_verdict(text: str | None, compress) -> tuple:
    """The fields of the verdict for one text; ``compress`` is a zstandard compress function."""
    raw = (text or "").encode()
    words = raw.split()  # bytes split at exactly the ASCII white space
    n_words = len(words)
    joined = b"".join(words)
    word_chars = len(joined) if joined.isascii() else len(joined.decode())
    n_symbols = sum(map(raw.count, (bytes([s]) for s in SYMBOLS)))
    n_repeat = repeated_words(words)
    base_failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * n_words
    plain = script_free(text or "")
    ratio = len(plain) / len(compress(plain)) if plain else 0.0
    low, high = BANDS[bisect_right(BANDS, len(plain), key=lambda band: band[0]) - 1][1:]
    chunks = [plain[i : i + CHUNK_BYTES] for i in range(0, len(plain), CHUNK_BYTES)]
    full = [c for c in chunks if len(c) == CHUNK_BYTES]
    odd = sum(not CHUNK_BAND[0] <= CHUNK_BYTES / len(compress(c)) <= CHUNK_BAND[1] for c in full)
    kept = not base_failed and low <= ratio <= high and 100 * odd <= MAX_ODD_CHUNK_PERCENT * len(full)
    return n_words, word_chars, n_symbols, repeated_lines(raw), n_repeat, ratio, odd, len(full), base_failed, kept


def _verdicts(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    verdicts = [text_verdict(t.as_py(), compress) for t in texts]
    columns = zip(*verdicts, strict=True) if verdicts else [()] * len(_FIELDS)
    arrays = [pa.array(values, kind) for values, (_, kind) in zip(columns, _FIELDS, strict=True)]
    return pa.StructArray.from_arrays(arrays, [name for name, _ in _FIELDS])


def quality_verdict(text: Column) -> Column:
    """Word statistics, compression figures and the verdict ``kept`` for a text column.

    A null text counts as empty: all counts are 0 and ``kept`` is false.  Every
    text is read whole; the result depends on the text alone, so repeated rows
    get equal verdicts.
    """
    return arrow_column(_verdicts, pa.struct(_FIELDS))(text)
