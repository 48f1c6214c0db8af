"""Spelling variants: words one letter apart, the rarer ones led to the common form.

Two words that differ by one letter agree in the first or in the second half of
the shorter or longer of them.  Words are dealt into groups that share a half, and
an FM-index over the delimited words of a block of groups answers all its words
together: each matches one half exactly from its end and extends over the other
half, allowing one error on the way.  Indexes are searched towards the start of
words; for errors in the second half the words are indexed in reverse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.llm.columns import keep_table

WORD = "[A-Za-z\u00c0-\u00ff]+"
#: Letters that a word has at least, and how often it occurs.
SHORTEST, FEWEST = 6, 5
#: A form occurs at least so many times as often as its variant.
DOMINANCE = 5
#: Letters in one index, unless a single group has more.
BLOCK_LETTERS = 150_000


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters in ``text``, A-Z lower-cased; none for a null text."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))).alias("word"))


class WordIndex:
    """FM-index over distinct words, each followed by a delimiter, searched from right to left.

    ``step[i, c]`` is where row ``i`` of the sorted suffixes goes when letter ``c`` is put
    in front, so an interval of suffixes is extended by two look-ups, and two rows side
    by side tell all letters that can come next.
    """

    def __init__(self, words: list[str]):
        text = "\0".join([*words, ""])
        letters, self.text = np.unique(np.frombuffer(text.encode("utf-32-le"), "<u4"), return_inverse=True)
        self.lengths = np.array([len(word) for word in words])
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.suffixes = self._sort(self.text)
        before = self.text[self.suffixes - 1]
        self.step = np.zeros((len(self.text) + 1, len(letters)), np.int32)
        self.step[np.arange(1, len(self.text) + 1), before] = 1
        np.cumsum(self.step, axis=0, out=self.step)
        self.step += np.searchsorted(np.sort(self.text), np.arange(len(letters))).astype(np.int32)

    @staticmethod
    def _sort(text: np.ndarray) -> np.ndarray:
        """Start of all rotations of the text in order, by doubling the compared length."""
        rank, width = text.astype(np.int64), 1
        while True:
            found, rank = np.unique(rank * len(text) + np.roll(rank, -width), return_inverse=True)
            if len(found) == len(text):
                return np.argsort(rank)
            width *= 2

    def one_error(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an asked word and another one that differs by one letter before the last ``exact`` letters."""
        step, text, starts = self.step, self.text, self.starts[asked]
        low, high = np.zeros(len(asked), np.int32), np.full(len(asked), len(self.starts), np.int32)
        ends = starts + self.lengths[asked]
        for back in range(1, int(exact.max(initial=0)) + 1):
            live = np.flatnonzero(exact >= back)
            letter = text[ends[live] - back]
            low[live], high[live] = step[low[live], letter], step[high[live], letter]

        # Letters still to match; words without an error yet, and (word, interval) after one.
        left = self.lengths[asked] - exact
        word, first, last = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        for rest in range(int(left.max(initial=-1)), -1, -1):
            clean = np.flatnonzero(left >= rest)
            below, above = step[low[clean]], step[high[clean]]
            row, letter = np.nonzero(below < above)
            row, letter = row[letter > 0], letter[letter > 0]
            inner = below[row, letter], above[row, letter]
            # One more letter in the other word: as many of this word are left.
            word, first, last = (np.concatenate(x) for x in ((word, clean[row]), (first, inner[0]), (last, inner[1])))
            if rest == 0:
                break
            own = text.take(starts + rest - 1, mode="clip")  # only read for words with as many letters left
            first, last = step[first, own[word]], step[last, own[word]]
            # Another letter, or none, in place of this word's.
            other = letter != own[clean[row]]
            word = np.concatenate([word, clean[row][other], clean])
            first = np.concatenate([first, inner[0][other], low[clean]])
            last = np.concatenate([last, inner[1][other], high[clean]])
            found = first < last
            word, first, last = word[found], first[found], last[found]
            low[clean], high[clean] = step[low[clean], own[clean]], step[high[clean], own[clean]]
        first, last = step[first, 0], step[last, 0]
        found = first < last
        others = np.searchsorted(self.starts, (self.suffixes[first[found]] + 1) % len(text))
        pairs = np.unique(np.stack([asked[word[found]], others], axis=1), axis=0)
        return pairs[:, 0], pairs[:, 1]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of whole groups, by which the batches are sorted, up to ``BLOCK_LETTERS`` letters or one group."""
    block, letters = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if block and row[:2] != block[-1][:2]:
                if letters > BLOCK_LETTERS or row[0] != block[-1][0]:
                    yield block
                    block, letters = [], 0
            block.append(row)
            letters += len(row[2])
    if block:
        yield block


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        turned = block[0][0]
        counts = {word: n for _, _, word, n, _ in block}
        words = list(counts)
        number = {word: i for i, word in enumerate(words)}
        asked = np.array([number[word] for _, _, word, _, asks in block if asks], np.int64)
        index = WordIndex([word[::-1] for word in words] if turned else words)
        lengths = index.lengths[asked]
        pairs = zip(*(ids.tolist() for ids in index.one_error(asked, lengths // 2 if turned else lengths - lengths // 2)), strict=True)
        named = [(words[a], words[b]) for a, b in pairs]
        if turned:  # pairs that agree in the second half are found there
            named = [(a, b) for a, b in named if not b.endswith(a[len(a) // 2 :])]
        columns = [a for a, _ in named], [b for _, b in named], [counts[b] for _, b in named]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])


def near_words(counted: DataFrame) -> DataFrame:
    """All pairs of a ``word`` and a ``near`` one that differ by one inserted, deleted or replaced letter.

    ``counted`` holds distinct words of two letters or more and how often they occur,
    ``n``; ``near_n`` is that of the near word.  Each pair comes in both orders.
    """
    length = F.length("word")
    roles = F.array(*(F.struct(F.lit(turned).alias("turned"), F.lit(more).alias("more")) for turned in (False, True) for more in (-1, 0, 1)))
    placed = counted.select("word", "n", F.explode(roles).alias("role")).select("word", "n", "role.*")
    # A word is found by words up to one letter longer or shorter, in the half that these match exactly.
    asking = (length + F.col("more")).alias("asking")
    placed = placed.select("turned", "word", "n", (F.col("more") == 0).alias("asks"), asking).where("asking > 1")
    half = F.when(F.col("turned"), F.expr("left(word, asking div 2)")).otherwise(F.expr("right(word, asking - asking div 2)"))
    groups = placed.select("turned", F.concat_ws(" ", "asking", half).alias("group"), "word", "n", "asks")
    return groups.repartition("turned", "group").sortWithinPartitions("turned", "group").mapInArrow(_search, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, dominance: int = DOMINANCE) -> DataFrame:
    """Each distinct ``word`` with its near words and the common form that it is a variant of.

    ``words`` has a row for each occurrence.  Words with fewer than ``shortest`` letters
    or ``fewest`` occurrences, and nulls, are left out.  Returns ``word``; ``form``, its
    near word with most occurrences (of equal ones the first in order of code points) if
    that has ``dominance`` times as many, else null; ``root``, the last word on the way
    from form to form, the word itself if it has none; ``n``; ``n_near``; and ``form_n``.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)
    counted = keep_table(counted, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.less")
    leads = form_n >= dominance * F.col("n")
    formed = counted.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.form")).alias("form"),
        F.when(leads, form_n).alias("form_n"),
    )
    formed = keep_table(formed, "forms")
    roots = last_forms(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(roots: DataFrame) -> DataFrame:
    """``word`` and ``root`` after following roots to the last; each round doubles the steps taken."""
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = keep_table(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")
