"""Near-duplicate documents by a forest of sorted MinHash signatures.

Every document's set of word shingles gets one MinHash signature for each tree.
In a tree's sorted order, signatures with a common prefix are neighbours and form
a region.  The length of that prefix adapts to the region: a short one where few
documents lie, which finds more distant copies, and a longer one where many do.
All members of a region are compared on their full sets.  Documents with equal
sets are one node from the start, regions with the same members are compared
once, and a region that stays dense is cut into blocks that are compared pair by
pair of blocks, so no task holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.llm.columns import keep_table
from zonekit.operators.components import connected_components

SHINGLE_WORDS = 5
#: Documents are linked when their sets overlap by at least this many percent of their union, unless told otherwise.
MIN_PERCENT = 85
#: How often a pair that is just alike enough may share no region of the longest prefix.
MISS_RATE = 1e-4
SHORT_PREFIX, PREFIX = 4, 6
#: Documents in a region of the short prefix from which the longer one is used.
CROWDED = 50
#: Documents and shingles in one block of a dense region.
BLOCK_DOCS = 1_500
BLOCK_SHINGLES = 2_000_000
#: Shingles, or cells of a comparison table, that one step works on.
STEP = 8_192
STEP_CELLS = 4_000_000

_RANDOM = np.random.default_rng(20_240_501)
_WORD_FACTORS = _RANDOM.integers(1 << 62, size=SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def trees_for(percent: int) -> int:
    """Trees in which pairs of this likeness share a region but for the accepted rate of misses."""
    return math.ceil(math.log(MISS_RATE) / math.log(1 - (min(percent, 99) / 100) ** PREFIX))


@cache
def _tree_hashes(trees: int) -> tuple[np.ndarray, np.ndarray]:
    """A factor and a mask for each place of each tree's signature."""
    rng = np.random.default_rng(20_240_502)
    factors = rng.integers(1 << 62, size=(trees * PREFIX, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, rng.integers(1 << 63, size=(trees * PREFIX, 1), dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a text.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed += codes[i : len(words) - width + 1 + i] * _WORD_FACTORS[i]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def region_keys(codes: np.ndarray, trees: int) -> list[tuple[int, int]]:
    """Hashes of the short and the long prefix of the signature in each tree."""
    factors, masks = _tree_hashes(trees)
    lowest = np.full(trees * PREFIX, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(codes), STEP):
        np.minimum(lowest, ((codes[i : i + STEP] ^ masks) * factors).min(axis=1), out=lowest)
    prefixes = lowest.reshape(trees, PREFIX)

    def key(prefix: np.ndarray, tree: int) -> int:
        return xxhash.xxh3_64_intdigest(prefix.tobytes(), seed=tree) - (1 << 63)

    return [(key(p[:SHORT_PREFIX], tree), key(p, tree)) for tree, p in enumerate(prefixes)]


def _describe(batches: Iterator[pa.RecordBatch], trees: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, short, long = [], [], [], []
        for text in batch["text"]:
            codes = shingles(text.as_py())
            sizes.append(len(codes))
            nodes.append(xxhash.xxh3_128_digest(codes.tobytes()) if len(codes) else None)
            keys = region_keys(codes, trees) if len(codes) else []
            short.append([key for key, _ in keys])
            long.append([key for _, key in keys])
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                batch["version"],
                pa.array(sizes, pa.int64()),
                pa.array(nodes, pa.binary()),
                *(pa.array(keys, pa.list_(pa.int64())) for keys in (short, long)),
            ],
            ["doc_id", "version", "n_shingles", "node", "short_keys", "long_keys"],
        )


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets that are alike enough: as few as connect all that are connected."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    codes, counts = np.unique(np.concatenate(sets), return_counts=True)
    codes = codes[counts > 1]  # the others are in no intersection
    shared = np.zeros((n, n), np.float32)  # exact up to 16 million shingles
    held = [np.searchsorted(codes, np.intersect1d(s, codes, assume_unique=True)) for s in sets]
    step = max(1, STEP_CELLS // n)
    for low in range(0, len(codes), step):
        table = np.zeros((n, min(step, len(codes) - low)), np.float32)
        for row, places in enumerate(held):
            table[row, places[np.searchsorted(places, low) : np.searchsorted(places, low + step)] - low] = 1
        shared += table @ table.T
    alike = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    links, waiting = [], np.ones(n, bool)
    for seed in range(n):
        reached = [seed] if waiting[seed] else []
        waiting[seed] = False
        while reached:
            row = reached.pop()
            new = np.flatnonzero(alike[row] & waiting)
            waiting[new] = False
            links += [(row, int(other)) for other in new]
            reached += new.tolist()
    return links


def _compare_regions(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with the same region and blocks."""
    rows = (row for batch in batches for row in zip(batch["task"].to_pylist(), batch["node"], batch["text"], strict=True))
    for _, members in groupby(rows, key=lambda row: row[0]):
        distinct = {node.as_py(): text for _, node, text in members}
        if len(distinct) < 2:
            continue
        nodes = list(distinct)
        links = linked_pairs([shingles(text.as_py()) for text in distinct.values()], percent)
        if links:
            yield pa.RecordBatch.from_arrays([pa.array([nodes[pair[i]] for pair in links], pa.binary()) for i in (0, 1)], ["a", "b"])


def _comparisons(described: DataFrame) -> DataFrame:
    """One row for each node and each comparison it takes part in: node, its text's row, task."""
    first = F.min(F.struct("doc_id", "version", "n_shingles", "short_keys", "long_keys")).alias("first")
    nodes = described.where("node is not null").groupBy("node").agg(first).select("node", "first.*")
    both = F.posexplode(F.arrays_zip("short_keys", "long_keys")).alias("tree", "keys")
    places = nodes.select("node", "doc_id", "version", "n_shingles", both)
    crowded = places.groupBy("tree", F.col("keys.short_keys").alias("short")).agg(F.count("*").alias("members"))
    crowded = crowded.where(F.col("members") > CROWDED).select(F.col("tree").alias("t"), "short")
    places = places.join(crowded, (F.col("tree") == F.col("t")) & (F.col("keys.short_keys") == F.col("short")), "left")
    key = F.when(F.col("t").isNull(), F.col("keys.short_keys")).otherwise(F.col("keys.long_keys"))
    places = keep_table(places.select("node", "doc_id", "version", "n_shingles", "tree", key.alias("key")), "signature-places")
    regions = places.groupBy("tree", "key").agg(
        F.count("*").alias("members"),
        F.sum("n_shingles").alias("shingles"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("xor"),
    )
    regions = regions.where("members > 1").dropDuplicates(["members", "sum", "xor"])
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_DOCS), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    regions = regions.select("tree", "key", blocks.cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")).cast("int")
    partners = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(F.col("own"), other).alias("low"), F.greatest(F.col("own"), other).alias("high")),
    )
    return (
        places.join(regions, ["tree", "key"])
        .withColumn("own", own)
        .select("node", "doc_id", "version", "tree", "key", F.explode(partners).alias("pair"))
        .select("node", "doc_id", "version", F.xxhash64("tree", "key", "pair.low", "pair.high").alias("task"))
    )


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``version``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked when at least ``percent`` of a hundred of their joint five-word
    shingles are in both.  ``component_id`` is the smallest id that can be reached over links,
    ``kept`` tells whether it is the document's own.  Documents without words are
    linked with nothing and kept, and so are rows without an id.  Repeated rows of
    one document share its result.  ``version`` is the hash of the text, null for a
    null text; it tells apart rows that share an id.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    schema = "doc_id long, version long, n_shingles long, node binary, short_keys array<long>, long_keys array<long>"
    described = keep_table(texts.mapInArrow(partial(_describe, trees=trees_for(percent)), schema), "shingle-signatures")
    known = described.where("doc_id is not null")
    compared = texts.join(_comparisons(known), ["doc_id", "version"]).select("task", "node", "text")
    links = compared.repartition("task").sortWithinPartitions("task").mapInArrow(partial(_compare_regions, percent=percent), "a binary, b binary")
    roots = connected_components(links)

    classes = known.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("lowest"))
    rooted = classes.join(roots, "node", "left").select("node", "lowest", F.coalesce("root", "node").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    found = rooted.join(lowest, "root").select("node", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return described.join(found, "node", "left").select(
        "doc_id",
        "version",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def one_of_each(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns; repeated rows share one fate."""
    dropped = near_duplicates(docs, percent).where("not kept").select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
    same = (docs["doc_id"] == dropped["_doc"]) & F.xxhash64(docs["text"]).eqNullSafe(dropped["_version"])
    return docs.join(dropped, same, "left_anti")
