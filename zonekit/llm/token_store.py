"""Token ids of a corpus in raw binary files, with keyed access to every document.

A store is a folder of shards and a small index.  A shard holds the ids of
consecutive documents and nothing else, each id as a little-endian unsigned
integer of 2 bytes (4 if the vocabulary needs them), so a training job can map it
into memory.  The index is a minimal perfect hash: it gives each of ``n`` keys its
own number below ``n`` from about three bits a key, and the entry with that number
says where the document lies.  Entries hold a fingerprint of their key instead of
the key, which tells keys apart that are not in the store.

Files get names of their own for each attempt of a task, and only those of tasks
that ended are listed, so lost or repeated tasks leave the store right.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from zonekit.llm.word_bpe import SEPARATORS, WORD_END
from zonekit.session import new_output_dir

#: Chunks of text between white space after which a worker begins to forget those that it used longest ago.
REMEMBERED = 250_000
#: A word of Latin letters and the marks after it: always two separate pieces.  Apostrophes can join
#: letters, and special tokens begin with ``<``.
WORD = re.compile(r"([a-zà-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)")
#: Characters of text that are encoded together.
GROUP_CHARS = 1_000_000
#: Keys in one part of the index, on average.
PART_KEYS = 100_000
#: Bits of the first level of the hash for each key.
SPREAD = 1.5
#: A document's place: a fingerprint of its key, its shard, first id in the shard and number of ids.
ENTRY = np.dtype([("mark", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u8")])
#: Bytes that are read from a shard at once, unless a document is longer.
READ_BYTES = 16_000_000


class ChunkEncoder:
    """Encodes texts with the tokenizers library, every distinct chunk between white space once.

    For lower-casing vocabularies that drop white space and end words in ``</w>``:
    there a chunk is encoded alike wherever it stands, and many words can be encoded
    as one text and told apart by their last tokens.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        size = 1 + max(self.tokenizer.get_vocab_size(), *vocabulary.values(), end_id)
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.kind).tobytes()
        self.last = np.zeros(size, bool)
        self.last[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        #: How special tokens begin, whose case counts.
        self.special = os.path.commonprefix([token.content for token in self.tokenizer.get_added_tokens_decoder().values()])
        #: For lower-case words of Latin letters, which normalizing leaves as they are and spaces tell apart.
        self.words = Tokenizer.from_str(definition)
        self.words.no_truncation()
        self.words.no_padding()
        self.words.normalizer = None
        self.words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text and the end id, as stored; a null text counts as empty."""
        found, group, size = [], [], 0
        for text in texts:
            group.append(self._chunks(text or ""))
            size += len(text or "")
            if size > GROUP_CHARS:
                found += self._encode_group(group)
                group, size = [], 0
        return found + self._encode_group(group)

    def _chunks(self, text: str) -> list[str]:
        if self.special not in text:
            try:
                text.encode("latin-1")  # there, Python lower-cases as the library does
                text = text.lower()
            except UnicodeEncodeError:
                pass
        return regex.split(r"\s+", text) if SEPARATORS.search(text) else text.split()

    def _encode_group(self, texts: list[list[str]]) -> list[bytes]:
        chunks = set().union(*texts)
        if len(self.known) + len(chunks) > REMEMBERED:
            self.known, self.older = {}, self.known
        self._learn(self._unknown(chunks))
        known = self.known.__getitem__
        return [b"".join(map(known, chunks)) + self.end for chunks in texts]

    def _unknown(self, chunks: set[str]) -> set[str]:
        """Those of ``chunks`` that must be encoded; ids of chunks used before are kept for longer."""
        new = chunks.difference(self.known)
        again = self.older.keys() & new
        self.known.update(zip(again, map(self.older.__getitem__, again), strict=True))
        return new.difference(again)

    def _learn(self, chunks: set[str]) -> None:
        known, words, others, ended = self.known, set(), set(), []
        for chunk in chunks:
            match = WORD.fullmatch(chunk)
            if match is None:
                others.add(chunk)
                continue
            word, marks = match.groups()
            words.add(word)
            if marks:
                others.add(marks)
                ended.append((chunk, word, marks))
        words = list(self._unknown(words))
        ids = np.array(self.words.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int64)
        cuts = ((np.flatnonzero(self.last[ids]) + 1) * self.kind.itemsize).tolist()
        raw = ids.astype(self.kind).tobytes()
        known.update(zip(words, [raw[low:high] for low, high in zip([0, *cuts], cuts)], strict=True))
        others = list(self._unknown(others))
        for chunk, encoding in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[chunk] = np.array(encoding.ids, self.kind).tobytes()
        known.update((chunk, known[word] + known[marks]) for chunk, word, marks in ended)


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> ChunkEncoder:
    return ChunkEncoder(definition, end_id)


def _output(uri: str) -> pa.NativeFile:
    system, path = pyarrow.fs.FileSystem.from_uri(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    return system.open_output_stream(path)


def _key_code() -> Column:
    """128 bits that stand for a key; a null id is a key too."""
    return F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), "copy").cast("binary")))


class PerfectHash:
    """Minimal perfect hash of 128-bit codes.

    Each level is a row of bits.  A key that is alone on its bit sets it and is done;
    keys that meet go on to the next, smaller level.  A key's number is the count of
    set bits before its own, read from a running count for each 64 bits.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, codes: np.ndarray) -> PerfectHash:
        if len(np.unique(codes, axis=0)) < len(codes):
            raise ValueError("the keys of an index must differ")
        sizes, rows = [], []
        while len(codes):
            size = -(-max(64, int(len(codes) * SPREAD)) // 64) * 64
            places = cls._places(codes, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            rows.append(np.packbits(alone, bitorder="little"))
            codes = codes[~alone[places]]
        bits = np.concatenate(rows) if rows else np.zeros(0, np.uint8)
        return cls(np.array(sizes, np.uint64), bits.view("<u8"))

    @staticmethod
    def _places(codes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = codes[:, 0] + codes[:, 1] * np.uint64(level + 1)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was not built in gets any number or -1."""
        found = np.full(len(codes), -1)
        left = np.arange(len(codes))
        for level, size in enumerate(self.sizes):
            places = self._places(codes[left], level, int(size)).astype(np.uint64) + self.starts[level]
            word, bit = (places >> np.uint64(6)).astype(np.int64), places & np.uint64(63)
            hit = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return found


def _codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 2)


def _index_file(codes: np.ndarray, entries: np.ndarray) -> bytes:
    """One part of the index: number of levels, of words and of keys, then the levels' sizes, the bits and the entries."""
    built = PerfectHash.build(codes)
    ordered = np.zeros(len(codes), ENTRY)
    ordered[built.numbers(codes)] = entries
    head = np.array([len(built.sizes), len(built.words), len(codes)], "<u8")
    return b"".join(part.tobytes() for part in (head, built.sizes, built.words, ordered))


@lru_cache(maxsize=2)
def _read_index(uri: str) -> tuple[PerfectHash, np.ndarray]:
    system, path = pyarrow.fs.FileSystem.from_uri(uri)
    with system.open_input_stream(path) as file:
        raw = file.read()
    levels, words, keys = np.frombuffer(raw, "<u8", 3).tolist()
    body = np.frombuffer(raw, "<u8", levels + words, 24)
    return PerfectHash(body[:levels], body[levels:]), np.frombuffer(raw, ENTRY, keys, 24 + 8 * (levels + words))


def _store_shard(definition: str, end_id: int, folder: str) -> Callable:
    """Write the texts of a partition as one shard and tell where each document lies."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encoder = _encoder(definition, end_id)
        shard = TaskContext.get().partitionId()
        uri = f"{folder}/shards/{shard:06d}-{uuid.uuid4().hex}.bin"
        offset, before, copy = 0, None, 0
        with _output(uri) as file:
            for batch in chain([first], batches):
                copies, lengths = [], []
                for doc_id in batch.column("doc_id").to_pylist():
                    copy = copy + 1 if (doc_id,) == before else 0
                    before = (doc_id,)
                    copies.append(copy)
                for ids in encoder.encode(batch.column("text").to_pylist()):
                    file.write(ids)
                    lengths.append(len(ids) // encoder.kind.itemsize)
                ends = np.cumsum([offset, *lengths], dtype=np.int64)
                offset = int(ends[-1])
                columns = {
                    "doc_id": batch.column("doc_id"),
                    "copy": pa.array(copies, pa.int64()),
                    "shard": pa.repeat(pa.scalar(shard, pa.int32()), len(copies)),
                    "file": pa.repeat(uri, len(copies)),
                    "id_bytes": pa.repeat(pa.scalar(encoder.kind.itemsize, pa.int32()), len(copies)),
                    "offset": pa.array(ends[:-1]),
                    "length": pa.array(lengths, pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return store


def _store_index(folder: str) -> Callable:
    """Write the entries of each part of the index, by which the rows are sorted, as one file."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _groups(batches, "part"):
            codes = _codes(rows.column("code"))
            entries = np.zeros(rows.num_rows, ENTRY)
            entries["mark"] = codes[:, 1] >> np.uint64(32)
            for name in ("shard", "offset", "length"):
                entries[name] = rows.column(name).to_numpy()
            uri = f"{folder}/index/{part:06d}-{uuid.uuid4().hex}.idx"
            with _output(uri) as file:
                file.write(_index_file(codes, entries))
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "index_file": [uri]})

    return store


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, part_keys: int = PART_KEYS) -> str:
    """Store the token ids of every ``text``, each followed by ``end_id``, in ascending order of ``doc_id``.

    Returns the folder of the store.  A null or empty text has the end id only; null
    ids come first.  Documents that share an id, repeated rows included, lie side by
    side in the order of their texts' hashes and are told apart by ``copy``, from 0.
    Other columns are not read.  An empty table gives an empty store.
    """
    folder = new_output_dir(docs.sparkSession, "token-store")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    key = docs.schema["doc_id"].dataType.simpleString()
    kind = f"doc_id {key}, copy long, shard int, file string, id_bytes int, offset long, length long"
    in_order.mapInArrow(_store_shard(definition, end_id, folder), kind).write.parquet(f"{folder}/places")
    places = docs.sparkSession.read.parquet(f"{folder}/places")

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    shards = places.groupBy("shard", "file", "id_bytes").agg(F.sum("length").alias("ids"))
    shards.withColumn("first_id", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{folder}/shard-list")

    parts = max(1, -(-places.count() // part_keys))
    coded = places.select(_key_code().alias("code"), "shard", "offset", "length").withColumn("part", _part(parts))
    files = coded.repartition("part").sortWithinPartitions("part").mapInArrow(_store_index(folder), "part int, index_file string")
    files.withColumn("parts", F.lit(parts)).write.parquet(f"{folder}/index-list")
    return folder


def stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``copy`` of all documents in a store."""
    return spark.read.parquet(f"{folder}/places").select("doc_id", "copy")


def read_tokens(keys: DataFrame, folder: str) -> DataFrame:
    """The stored ids of the documents that ``keys`` names by ``doc_id`` and ``copy``.

    Returns ``doc_id``, ``copy``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``: little-endian unsigned 32-bit integers, end id
    included.  Keys that the store lacks give no row, repeated ones a row each.
    Each key costs one look into the index and one range of a shard.
    """
    spark = keys.sparkSession
    index = spark.read.parquet(f"{folder}/index-list")
    parts = (index.select("parts").first() or [1])[0]
    coded = keys.select("doc_id", "copy", _key_code().alias("code")).withColumn("part", _part(parts))
    coded = coded.join(index.select("part", "index_file"), "part").repartition("part").sortWithinPartitions("index_file")
    key = keys.schema["doc_id"].dataType.simpleString()
    found = coded.mapInArrow(_look_up, f"doc_id {key}, copy long, shard int, offset long, length long")
    shards = spark.read.parquet(f"{folder}/shard-list").select("shard", "file", "id_bytes", "first_id")
    placed = found.join(shards, "shard").repartition("file").sortWithinPartitions("file", "offset")
    return placed.mapInArrow(_read_ranges, f"doc_id {key}, copy long, start long, n_tokens long, ids binary")


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the keys that the index holds."""
    for uri, rows in _groups(batches, "index_file"):
        index, entries = _read_index(uri)
        codes = _codes(rows.column("code"))
        numbers = index.numbers(codes)
        found = entries[numbers]
        held = pa.array((numbers >= 0) & (found["mark"] == codes[:, 1] >> np.uint64(32)))
        columns = {"doc_id": rows.column("doc_id"), "copy": rows.column("copy"), "shard": pa.array(found["shard"].astype(np.int32))}
        columns |= {name: pa.array(found[name].astype(np.int64)) for name in ("offset", "length")}
        yield from pa.table(columns).filter(held).combine_chunks().to_batches()


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of documents in the order in which they lie, neighbours with one read."""
    for batch in batches:
        files = batch.column("file").to_pylist()
        width = batch.column("id_bytes").to_numpy()
        low = batch.column("offset").to_numpy() * width
        high = low + batch.column("length").to_numpy() * width
        first = 0
        for last in range(1, len(files) + 1):
            if last < len(files) and files[last] == files[first] and high[last] - low[first] <= READ_BYTES:
                continue
            raw = _range(files[first], int(low[first]), int(high[last - 1]))
            kind = np.dtype(f"<u{width[first]}")
            ids = [np.frombuffer(raw[a:b], kind).astype("<u4").tobytes() for a, b in zip(low[first:last] - low[first], high[first:last] - low[first])]
            rows = batch.slice(first, last - first)
            columns = {name: rows.column(name) for name in ("doc_id", "copy")}
            start = rows.column("first_id").to_numpy() + rows.column("offset").to_numpy()
            yield pa.RecordBatch.from_pydict(columns | {"start": pa.array(start), "n_tokens": rows.column("length"), "ids": pa.array(ids, pa.binary())})
            first = last


def _range(uri: str, low: int, high: int) -> memoryview:
    system, path = pyarrow.fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        return memoryview(file.read_at(high - low, low))


def _part(parts: int) -> Column:
    """The part of the index that holds a key, by the first bytes of its code."""
    return (F.conv(F.hex(F.substring("code", 1, 4)), 16, 10).cast("long") % parts).cast("int")


def _groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[object, pa.Table]]:
    """The rows of each value of a column by which the batches are sorted."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        values = batch.column(column).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            if held and values[low] != current:
                yield current, pa.Table.from_batches(held).combine_chunks()
                held = []
            current = values[low]
            held.append(batch.slice(low, high - low))
    if held:
        yield current, pa.Table.from_batches(held).combine_chunks()
