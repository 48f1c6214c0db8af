"""Ranked lexical search: the best documents for each item of a query set.

Documents are searched where they lie, in blocks.  Within a block each term has a
list of documents sorted by impact, the score it adds to them.  An item's lists are
read from the top, a stretch of all at a time (no random access): a document's score
is at least what was read of it, and at most that plus the next impact of every list
in which it was not seen.  Reading ends when all documents that may still belong to
the best have exact scores, so membership, order and ties are certain.  A block starts
with the scores that the best of earlier blocks of its task have reached, and later
blocks often end after a few reads.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonekit.llm.columns import arrow_column, keep_table

#: ASCII letters and digits, and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Documents returned for each item.
BEST = 10
#: Items that are searched for in one pass over the documents; their terms go to every task.
ITEMS_AT_ONCE = 2_000
#: Entries read from each list at first; each further read is twice as long.
FIRST_READ = 64


def terms_of(text: str) -> list[str]:
    """The terms of a text in order, A-Z lower-cased."""
    return TERM.findall(text.encode().lower().decode())  # bytes are lower-cased as ASCII


def _count_terms(numbers: dict[str, int]) -> Callable:
    """Number of terms of each text, and how often it holds each of the numbered ones."""
    kind = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])

    def count(texts: pa.Array) -> pa.Array:
        totals, terms, times, ends = [], [], [], [0]
        for text in texts:
            found = Counter(terms_of(text.as_py() or ""))
            totals.append(found.total())
            held = [(numbers[term], found[term]) for term in numbers.keys() & found.keys()]
            terms += [number for number, _ in held]
            times += [n for _, n in held]
            ends.append(len(terms))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (terms, times)]
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), *lists], fields=list(kind))

    return arrow_column(count, kind)


def resolve_best(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, best: int, bar: float) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``best`` and reach ``bar``, with exact scores, by reading lists in order of impact.

    ``lists`` holds document numbers and falling impacts.  All that tie with the last
    of the best are returned.
    """
    low = np.zeros(documents)
    seen = np.zeros((len(lists), documents), bool)
    done, length = 0, FIRST_READ
    while True:
        for row, (numbers, impacts) in enumerate(lists):
            part = numbers[done : done + length]
            low[part] += impacts[done : done + length]
            seen[row, part] = True
        done += length
        length *= 2
        ahead = np.array([impacts[done] if done < len(impacts) else 0.0 for _, impacts in lists])
        high = low + ahead.sum() - ahead @ seen
        if documents > best:
            bar = max(bar, np.partition(low, documents - best)[documents - best])
        possible = np.flatnonzero((high >= bar) & (high > 0))
        if (high[possible] == low[possible]).all():
            return possible, low[possible]


def _search(items: list[tuple[int, list[tuple[int, int]]]], weights: np.ndarray, documents: int, terms: int, best: int) -> Callable:
    """The best documents of a partition for each item: (item, doc_id, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders: list[list[tuple[int, bool, object]]] = [[] for _ in items]  # (-score, id is null, id), best first
        for batch in batches:
            ids = batch.column("doc_id")
            n = batch.column("n").to_numpy()
            held = np.diff(batch.column("terms").offsets.to_numpy())
            owner = np.repeat(np.arange(len(n)), held)
            term = batch.column("terms").flatten().to_numpy()
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            length = 25 + 75 * n * documents // terms
            impact = weights[term] * (1_000_000_000 * times // (1_000 * times + 8 * length[owner]))
            order = np.lexsort((-impact, term))
            owner, impact = owner[order], impact[order].astype(float)
            starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
            for place, (_, asked) in enumerate(items):
                lists = [(owner[starts[t] : starts[t + 1]], impact[starts[t] : starts[t + 1]] * times) for t, times in asked]
                known = leaders[place]
                bar = float(-known[-1][0]) if len(known) == best else 1.0
                found, scores = resolve_best([x for x in lists if len(x[0])], len(n), best, bar)
                if len(found):
                    rows = zip((-scores).astype(np.int64).tolist(), ids.take(pa.array(found)).to_pylist(), strict=True)
                    leaders[place] = sorted([*known, *((score, doc_id is None, doc_id) for score, doc_id in rows)], key=_rank)[:best]
        found = [(place, doc_id, -score) for place, rows in enumerate(leaders) for score, _, doc_id in rows]
        if found:
            places, doc_ids, scores = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(doc_ids, ids.type), pa.array(scores, pa.int64())], ["item", "doc_id", "score"])

    return search


def _rank(row: tuple[int, bool, object]) -> tuple:
    return row if not row[1] else row[:2]


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Both tables have a ``text``.  A term's weight falls with the number of documents that
    hold it; its part of a score grows with its share of the document and is counted as
    often as the item repeats it.  Scores are integers above 0.  Equal scores are ordered
    by ``doc_id``, nulls last.  Texts that share an ``item_id`` are one item, repeated rows
    count once.  Null and empty texts hold no terms and find nothing.  Documents that share
    an id are ranked each for itself.
    """
    named = items.select("item_id", "text").distinct().groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_list("text"))).alias("text"))
    named = keep_table(named, "items")
    count = named.count()
    passes = max(1, -(-count // ITEMS_AT_ONCE))
    found = [
        _search_items(docs, named.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number), best)
        for number in range(passes)
    ]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search_items(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """The best documents of every partition for a bounded number of items."""
    spark = docs.sparkSession
    asked = [(row.item_id, Counter(terms_of(row.text))) for row in items.collect()]
    numbers = {term: number for number, term in enumerate(sorted(set().union(*(terms for _, terms in asked))))}
    counted = docs.select("doc_id", _count_terms(numbers)(F.col("text")).alias("found")).select("doc_id", "found.*")
    counted = keep_table(counted.where("n > 0"), "term-counts")
    documents, terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1))).cast("long")
    weights = np.zeros(len(numbers), np.int64)
    for term, value in holders.select("term", weight).collect():  # one row for each term of the items
        weights[term] = value
    numbered = [(number, [(numbers[term], times) for term, times in found.items()]) for number, (_, found) in enumerate(asked)]
    leaders = counted.mapInArrow(_search(numbered, weights, documents, max(terms, 1), best), f"item int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    ids = spark.createDataFrame([(number, item_id) for number, (item_id, _) in enumerate(asked)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return leaders.join(F.broadcast(ids), "item").select("item_id", "doc_id", "score")
