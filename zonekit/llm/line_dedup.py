"""Removal of lines that repeat across documents.

Line hashes are dealt into ranges of (hash, document, position) and sorted, so
the first occurrence of a line streams past before its repeats.  A very common
line may fill several ranges; the document that owns it is then settled by a
table with two rows for each range.  The result is one compressed bitmap of kept
lines for each document, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.llm.columns import arrow_column, keep_table

#: Shorter lines are never dropped.
MIN_KEY_CHARS = 10


def line_keys(text: str) -> list[tuple[int, bytes]]:
    """Position and key (trimmed, A-Z lower-cased) of each line long enough to be compared."""
    found = []
    for position, line in enumerate(text.encode().lower().split(b"\n")):
        key = line.strip()  # bytes are trimmed of exactly the ASCII white space
        if len(key) >= MIN_KEY_CHARS and (len(key) >= 4 * MIN_KEY_CHARS or len(key.decode()) >= MIN_KEY_CHARS):
            found.append((position, key))
    return found


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, positions, hashes = [], [], []
        for row, text in enumerate(batch["text"]):
            for position, key in line_keys(text.as_py()):
                rows.append(row)
                positions.append(position)
                hashes.append(xxhash.xxh3_128_digest(key))
        codes = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        owners = batch.select(["doc_id", "version"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(codes[:, 0].copy()), pa.array(codes[:, 1].copy()), *owners.columns, pa.array(positions, pa.int32())],
            ["hash_a", "hash_b", "doc_id", "version", "position"],
        )


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of sorted lines that are not in the first document of their run.

    Runs that touch an end of the range may go on in another one.  All rows of
    the first run and one row of the last are returned with ``open`` set.
    """
    run: tuple | None = None  # hashes of the current run and its first document
    in_first, last_row = True, None
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, doc = (batch[name].to_numpy(zero_copy_only=False) for name in ("hash_a", "hash_b", "doc_id"))
        starts = np.ones(len(a), bool)
        starts[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        if run and run[:2] == (a[0], b[0]):
            starts[0] = False
        first_of = np.maximum.accumulate(np.where(starts, np.arange(len(a)), -1))
        owner = np.where(first_of >= 0, doc[first_of], run[2] if run else 0)
        opened = np.zeros(len(a), bool)
        if in_first:
            later = np.flatnonzero(starts)[0 if run else 1 :]
            opened[: later[0] if len(later) else len(a)] = True
            in_first = not len(later)
        if starts.any():
            last = int(np.flatnonzero(starts)[-1])
            last_row = None if opened[last] else batch.slice(last, 1)
        run = (a[-1], b[-1], owner[-1])
        picked = pa.array(opened | (doc != owner))
        yield batch.append_column("open", pa.array(opened)).filter(picked)
    if last_row is not None:
        yield last_row.append_column("open", pa.array([True]))


def _pack(positions: pa.Array) -> pa.Array:
    def bitmap(dropped: list[int]) -> bytes:
        keep = np.ones(max(dropped) // 8 * 8 + 8, bool)  # whole bytes, as the packed bits are
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pa.array([bitmap(p.as_py()) for p in positions], pa.binary())


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``n_dropped`` and ``keep`` for documents that lose lines.

    ``version`` is the hash of the text, which tells apart rows that share an id.
    ``keep`` holds one bit for each line up to the last one dropped, first line in
    the highest bit, compressed with zlib; later lines stay.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), "text"
    )
    order = ["hash_a", "hash_b", "doc_id", "position"]
    schema = "hash_a long, hash_b long, doc_id long, version long, position int"
    lines = texts.mapInArrow(_hash_lines, schema)
    repeats = lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_find_repeats, f"{schema}, open boolean")
    repeats = keep_table(repeats, "repeated-lines")
    owners = repeats.where("open").groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("owner"))
    # Two keys for each range at most, however many lines there are.
    settled = repeats.join(F.broadcast(owners), ["hash_a", "hash_b"], "left").where("owner is null or doc_id > owner")
    dropped = settled.groupBy("doc_id", "version").agg(F.collect_set("position").alias("positions"))
    return dropped.select(
        "doc_id", "version", F.size("positions").cast("long").alias("n_dropped"), arrow_column(_pack, pa.binary())("positions").alias("keep")
    )


def _apply(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    kept = []
    for text, bitmap in zip(texts, bitmaps, strict=True):
        text = text.as_py() or ""
        if bitmap.is_valid:
            lines = text.split("\n")
            keep = np.ones(len(lines), bool)
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))[: len(lines)]
            keep[: len(bits)] = bits
            text = "\n".join(line for line, stays in zip(lines, keep, strict=True) if stays)
        kept.append(text)
    return pa.array(kept, pa.string())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``, which replace any of the same name.

    A line whose key is in several documents stays only in the one with the
    smallest id, there each time it occurs.  Documents without an id, null and
    empty texts lose nothing; a null text counts as one empty line.  Repeated
    rows of one document are one document and keep the same lines.
    """
    bitmaps = keep_bitmaps(docs).select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep")
    )
    joined = docs.join(bitmaps, (docs["doc_id"] == bitmaps["_doc"]) & (F.xxhash64(docs["text"]) == bitmaps["_version"]), "left")
    text = F.coalesce(docs["text"], F.lit(""))
    return joined.select(
        *(docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped", "kept_text")),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(bitmaps["_dropped"], F.lit(0)).cast("long").alias("n_dropped"),
        arrow_column(_apply, pa.string())(docs["text"], bitmaps["_keep"]).alias("kept_text"),
    )
