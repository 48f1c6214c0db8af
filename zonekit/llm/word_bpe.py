"""Byte-pair encoding of whole texts by a depth-first walk over distinct words.

The encoding of a prefix ends in one token, and dropping that token leaves the
encoding of a shorter prefix.  It is therefore enough to know the last token of
every prefix.  Distinct words in sorted order visit their trie depth first; the
path from the root keeps the last token at each depth, so a prefix shared by
many words is worked out once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from tokenizers import Regex, normalizers, pre_tokenizers

from zonekit.llm.columns import arrow_column

WORD_END = "</w>"
#: Key of a trie node that holds the token ending there.
TOKEN = -1
#: How the vocabulary's pre-tokeniser cuts a lower-cased text.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
PIECES = regex.compile(PATTERN)
LIBRARY_SPLIT = pre_tokenizers.Split(Regex(PATTERN), "removed", invert=True)
LIBRARY_LOWER = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
#: Python's str.split() also cuts at these, which are no white space in Unicode.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Encoded words that one Python worker remembers.
REMEMBERED = 300_000
#: Pairs of tokens that it remembers.
PAIRS = 200_000
#: Characters of text whose new words are walked together.
GROUP_CHARS = 1_000_000


#: From here on, Unicode versions disagree about letters.
FIRST_UNSETTLED = "\u0558"


def split_pieces(text: str) -> list[bytes]:
    """The pieces of a text without special tokens.

    Texts in scripts that still grow are lower-cased and cut with the Unicode tables
    of the tokenizers library, all others with those of Python, which are the same
    there and faster.
    """
    if max(text, default="") >= FIRST_UNSETTLED:
        return [piece.encode() for piece, _ in LIBRARY_SPLIT.pre_tokenize_str(LIBRARY_LOWER.normalize_str(text))]
    # Lower-casing is by character: no final form of sigma.
    return [piece.encode() for piece in PIECES.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _by_ending(tokens: dict[bytes, int]) -> dict:
    """A trie of the tokens read from their last byte to their first."""
    root: dict = {}
    for raw, number in tokens.items():
        node = root
        for byte in reversed(raw):
            node = node.setdefault(byte, {})
        node[TOKEN] = number
    return root


class WordBpe:
    """Encoder for a tokenizer file with word-end byte-pair merges."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        inner: dict[bytes, int] = {}
        final: dict[bytes, int] = {}
        for token, number in vocabulary.items():
            ends = token.endswith(WORD_END) and token != WORD_END
            raw = bytes(to_byte[c] for c in (token[: -len(WORD_END)] if ends else token))
            (final if ends else inner)[raw] = number
        self.inner_ends, self.final_ends = _by_ending(inner), _by_ending(final)
        self.merges: dict[tuple[int, int], int] = {}
        self.made_of = {}
        self.born = dict.fromkeys(vocabulary.values(), -1)
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, merged = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.merges[a, b] = rank
            self.made_of[merged] = (a, b)
            self.born[merged] = rank
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[int, int], bool] = {}

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether neighbours ``a`` and ``b`` survive all merges as two tokens.

        Merges are undone from the last to the first.  The pieces that touched
        at any time must have no merge that would have come before the next
        growth of either; on equal rank the left pair merges first.
        """
        merges, born, made_of = self.merges, self.born, self.made_of
        limit, left_first = len(merges), False
        while True:
            rank = merges.get((a, b))
            if rank is not None and (rank < limit or left_first and rank == limit):
                return False
            if born[a] > born[b]:
                limit, left_first = born[a], False
                a = made_of[a][1]
            elif born[b] >= 0:
                limit, left_first = born[b], True
                b = made_of[b][0]
            else:
                return True

    def last_token(self, word: bytes, end: int, path: list[tuple[int, int]], ends: dict) -> tuple[int, int]:
        """Last token of ``word[:end]`` and where it starts, given those of all shorter prefixes."""
        apart = self.apart
        for start in range(end - 1, -1, -1):
            ends = ends.get(word[start])
            if ends is None:
                break
            token = ends.get(TOKEN)
            if token is None:
                continue
            if start == 0:
                return token, 0
            pair = path[start][0], token
            fits = apart.get(pair)
            if fits is None:
                fits = apart[pair] = self.stay_apart(*pair)
            if fits:
                return token, start
        raise ValueError(f"no encoding for {word!r}")

    def encode_words(self, words: set[bytes]) -> dict[bytes, list[int]]:
        """Token ids of each word, by a depth-first walk over the trie of all words."""
        found = {}
        path: list[tuple[int, int]] = [(-1, -1)]  # last token and its start for each prefix length
        last_token, inner_ends, final_ends = self.last_token, self.inner_ends, self.final_ends
        before = b""
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word[:-1], strict=False):
                if x != y:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(len(path), len(word)):
                path.append(last_token(word, end, path, inner_ends))
            token, start = last_token(word, len(word), path, final_ends)
            ids = [token]
            while start:
                token, start = path[start]
                ids.append(token)
            found[word] = ids[::-1]
            before = word
        return found

    def learn(self, chunks: set[str]) -> None:
        """Remember the encodings of texts without white space."""
        pieces = {}
        for chunk in chunks:
            parts = self.special_split.split(chunk) if self.special_split else [chunk]
            pieces[chunk] = [
                found
                for part in parts
                for found in (
                    [self.special[part]]
                    if part in self.special
                    else split_pieces(part)
                )
            ]
        words = self.encode_words({p for found in pieces.values() for p in found if isinstance(p, bytes)})
        for chunk, found in pieces.items():
            ids = [i for p in found for i in ([p] if isinstance(p, int) else words[p])]
            self.known[chunk] = np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Token ids of each text; a null text counts as empty."""
        encoded: list[bytes] = []
        group: list[list[str]] = []
        size = 0
        for text in texts:
            text = text or ""
            group.append(regex.split(r"\s+", text) if SEPARATORS.search(text) else text.split())
            size += len(text)
            if size > GROUP_CHARS:
                encoded += self._encode_group(group)
                group, size = [], 0
        encoded += self._encode_group(group)
        offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), np.int32))

    def _encode_group(self, texts: list[list[str]]) -> list[bytes]:
        chunks = set().union(*texts)
        if len(self.known) + len(chunks) > REMEMBERED:
            self.known = {chunk: self.known[chunk] for chunk in chunks.intersection(self.known)}
        if len(self.apart) > PAIRS:
            self.apart.clear()
        self.learn(chunks.difference(self.known))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in texts]


@lru_cache(maxsize=2)
def _load(definition: str) -> WordBpe:
    return WordBpe(definition)


@lru_cache(maxsize=2)
def _token_names(definition: str) -> pa.Array:
    """Text of every token in order of its id: all that decoding needs."""
    spec = json.loads(definition)
    names = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    return pa.array(sorted(names, key=names.get), pa.large_string())


def _join_tokens(names: pa.Array, ids: pa.Array) -> pa.Array:
    """The tokens of each list joined by one space, as this kind of vocabulary decodes."""
    offsets = pc.subtract(ids.offsets, ids.offsets[0]).cast(pa.int64())
    texts = pc.binary_join(pa.LargeListArray.from_arrays(offsets, names.take(ids.flatten())), pa.scalar(" ", pa.large_string()))
    return texts.cast(pa.string())


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def bpe_encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids (array of int) of a text column.

    The file is read here and its content sent along, so executors need no
    copy.  A null or empty text gives an empty array; special tokens written out
    in a text keep their own ids.
    """
    definition = _definition(tokenizer_file)
    return arrow_column(lambda texts: _load(definition).encode(texts.to_pylist()), pa.list_(pa.int32()))(text)


def bpe_decode(ids: Column, tokenizer_file: str) -> Column:
    """The text that token ids stand for; an empty array gives an empty text."""
    definition = _definition(tokenizer_file)
    return arrow_column(lambda ids: _join_tokens(_token_names(definition), ids), pa.string())(ids)


def bpe_round_trip(text: Column, tokenizer_file: str) -> Column:
    """``token_ids`` as by ``bpe_encode`` and the text ``decoded`` from them, both from one Python worker."""
    definition = _definition(tokenizer_file)

    def encode(texts: pa.Array) -> pa.Array:
        ids = _load(definition).encode(texts.to_pylist())
        return pa.StructArray.from_arrays([ids, _join_tokens(_token_names(definition), ids)], ["token_ids", "decoded"])

    return arrow_column(encode, pa.struct([("token_ids", pa.list_(pa.int32())), ("decoded", pa.string())]))(text)


def _plain_text(decoded: str) -> str:
    """Decoded token names as text again: bytes instead of their characters, and a space after each word."""
    joined = decoded.replace(" ", "").replace(WORD_END, " ")
    return joined.translate(_bytes_of_characters()).encode("latin-1", "replace").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _bytes_of_characters() -> dict[int, int]:
    return {ord(character): byte for byte, character in enumerate(byte_characters())}


def bpe_encode_checked(text: Column, tokenizer_file: str) -> Column:
    """``token_ids`` as by ``bpe_encode``, and ``same_again``: whether decoding and encoding them gives the same ids.

    All steps share one Python worker, so the encoder's tables are held only once.
    """
    definition = _definition(tokenizer_file)

    def encode(texts: pa.Array) -> pa.Array:
        ids = _load(definition).encode(texts.to_pylist())
        again = _load(definition).encode([_plain_text(line) for line in _join_tokens(_token_names(definition), ids).to_pylist()])
        same = pa.array([a.equals(b) for a, b in zip(ids, again, strict=True)], pa.bool_())
        return pa.StructArray.from_arrays([ids, same], ["token_ids", "same_again"])

    return arrow_column(encode, pa.struct([("token_ids", pa.list_(pa.int32())), ("same_again", pa.bool_())]))(text)
