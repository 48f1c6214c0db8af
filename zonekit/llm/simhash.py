"""SimHash fingerprints of documents, and the search for close fingerprints.

Every word votes on each bit of a 128-bit fingerprint with its hash, weighted by
its length: long words tell texts apart, short ones are mostly grammar.  Votes
are plain sums, so a document is counted in parts wherever its words lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.llm.columns import keep_table
from zonekit.llm.neighbours import with_next

BITS = 128
HALF = 32
#: Picks a bit from each half of a 64-bit hash: one sum counts the votes for both.
LANES = (1 << HALF) | 1
LONGEST_WEIGHED = 16
#: Fingerprints differing in at most this many bits are close.
RADIUS = 3
#: Partners are searched for documents whose id this number divides.
SEARCHED = 20
#: Bits in which partners may differ.  Nine of ten copies with 2 % of their words
#: changed lie within 11 bits; from 12 bits on, most pairs are unrelated texts.
PARTNER_RADIUS = 11
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _votes() -> list[Column]:
    """Sums that hold, in two 32-bit lanes each, the weight of the words with a bit set."""
    return [
        F.sum(F.shiftrightunsigned(code, bit).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"v{number}_{bit}")
        for number, code in enumerate(("code_a", "code_b"))
        for bit in range(HALF)
    ]


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (32 hexadecimal digits) of each ``text``.

    Rows with equal keys must have equal texts and give one row.  Equal texts get
    equal fingerprints.  A text without words, null included, gets zeros.
    """
    words = texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), WHITE_SPACE)).alias("word"))
    hashed = words.select(
        *keys,
        F.least(F.length("word"), F.lit(LONGEST_WEIGHED)).cast("long").alias("weight"),
        F.xxhash64("word").alias("code_a"),
        F.xxhash64("word", F.lit(1)).alias("code_b"),
    )
    votes = hashed.groupBy(*keys).agg(F.sum("weight").alias("total"), *_votes())

    def wins(column: str, high: bool) -> Column:
        votes_for = F.shiftrightunsigned(column, HALF) if high else F.col(column).bitwiseAND(F.lit((1 << HALF) - 1))
        return F.when(votes_for * 2 > F.col("total"), F.lit("1")).otherwise(F.lit("0"))

    blocks = []
    for number in range(2):
        for high in (True, False):
            bits = F.concat(*(wins(f"v{number}_{bit}", high) for bit in reversed(range(HALF))))
            blocks.append(F.lpad(F.lower(F.conv(bits, 2, 16)), HALF // 4, "0"))
    return votes.select(*keys, F.concat(*blocks).alias("fingerprint"))


def _word(fingerprint: Column | str, half: int) -> Column:
    """One 32-bit block of a fingerprint as a number."""
    return F.conv(F.substring(fingerprint, 1 + half * 8, 8), 16, 10).cast("long")


def distance(a: Column | str, b: Column | str) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(_word(a, i).bitwiseXOR(_word(b, i))) for i in range(1, 4)), F.bit_count(_word(a, 0).bitwiseXOR(_word(b, 0))))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def close_fingerprints(found: DataFrame, radius: int = RADIUS) -> DataFrame:
    """The distinct fingerprints that have another one within ``radius`` bits.

    Two fingerprints that differ in at most ``radius`` < 4 bits agree in one of
    four 32-bit blocks whole.  Each of the four tables puts another block first,
    and a semi-join on that block stops at the first close partner, so a large
    group of near copies yields one row for each member and no pairs.
    """
    if not 0 < radius < 4:
        raise ValueError("four blocks find radii from 1 to 3")
    each = found.select("fingerprint").distinct()
    tables = each.select("fingerprint", F.posexplode(F.array(*(_word("fingerprint", i) for i in range(4)))).alias("table", "block"))
    other = tables.select(F.col("fingerprint").alias("other"), F.col("table").alias("t"), F.col("block").alias("b"))
    close = (F.col("table") == F.col("t")) & (F.col("block") == F.col("b")) & (F.col("fingerprint") != F.col("other"))
    near = distance("fingerprint", "other") <= radius
    return tables.join(other, close & near, "left_semi").select("fingerprint").distinct()


def _half(fingerprint: str, number: int) -> Column:
    """The first or second 64 bits of a fingerprint as a signed number."""
    return F.conv(F.substring(fingerprint, 1 + number * 16, 16), 16, -10).cast("long")


def partners(searched: DataFrame, found: DataFrame, radius: int = PARTNER_RADIUS) -> DataFrame:
    """All pairs of a ``fingerprint`` in ``searched`` and an ``other`` in ``found`` within ``radius`` bits.

    Both tables hold distinct fingerprints; ``found`` may have further columns, which
    are returned.  ``distance`` is 0 where a fingerprint meets itself.  The bits are
    cut into more than ``radius`` / 2 blocks, so close fingerprints differ in at most
    one bit of some block.  Searched ones look up each of their blocks as it is and
    with each bit flipped; a pair is taken in the first block that finds it.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must lie between 0 and {BITS - 1}")
    in_half = min(radius // 4 + 1, BITS // 2)
    edges = [BITS // 2 * i // in_half for i in range(in_half + 1)]
    widest = max(high - low for low, high in zip(edges, edges[1:]))

    def blocks(halves: list[Column]) -> list[Column]:
        cut = [(low, BITS // 2 - high + low) for low, high in zip(edges, edges[1:])]
        return [F.shiftrightunsigned(F.shiftleft(half, unused - low), unused) for half in halves for low, unused in cut]

    def placed(rows: DataFrame, *names: str) -> DataFrame:
        halves = rows.select(*(c for c in rows.columns if c != "fingerprint"), *(_half("fingerprint", i).alias(n) for i, n in enumerate(names)))
        return halves.select("*", F.posexplode(F.array(*blocks([F.col(n) for n in names]))).alias("place", "block"))

    one = F.lit(1).cast("long")
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(one, bit) for bit in range(widest)))
    probes = placed(searched.select("fingerprint"), "a", "b").withColumn("flip", F.explode(flips))
    probes = probes.select("a", "b", "place", F.col("block").bitwiseXOR(F.col("flip")).alias("block"))
    others = placed(found, "c", "d").withColumnsRenamed({"place": "other_place", "block": "other_block"})
    differing = [F.col("a").bitwiseXOR(F.col("c")), F.col("b").bitwiseXOR(F.col("d"))]
    bits = F.bit_count(differing[0]) + F.bit_count(differing[1])
    first = F.coalesce(*(F.when(F.bit_count(block) <= 1, F.lit(i)) for i, block in enumerate(blocks(differing))))
    same = (F.col("place") == F.col("other_place")) & (F.col("block") == F.col("other_block"))
    pairs = probes.join(others, same & (bits <= radius) & (first == F.col("place")))

    def text(*halves: str) -> Column:
        return F.lower(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))

    further = [c for c in found.columns if c != "fingerprint"]
    return pairs.select(text("a", "b").alias("fingerprint"), text("c", "d").alias("other"), bits.alias("distance"), *further)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document beside those of an edited version and of the next document.

    The next document has the next smaller id; after the smallest comes the
    largest.  The edited version replaces the last half of the text by the start
    of the next one.  Texts that share an id are documents of their own, ordered by
    the hash ``version`` of the text; repeated rows give one row.  Null texts count
    as empty and null ids come last.  ``near_copy`` tells whether another document
    has the same fingerprint or one within ``RADIUS`` bits.

    ``partners`` holds, for documents whose id is divisible by ``SEARCHED``, every
    fingerprint within ``PARTNER_RADIUS`` bits that another document has, nearest
    first: its distance, the lowest id with it, the fingerprint, and how many other
    documents have it.  It is null for the documents that are not searched.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("version"), F.length(text).cast("long").alias("n_chars"), text.alias("text"))
    found = keep_table(fingerprints(texts, "doc_id", "version", "n_chars"), "fingerprints")
    # In ascending order, "next" is the document that takes the start of "this" one.
    pairs = keep_table(with_next(found.select("doc_id", "version", "n_chars"), cyclic=True), "next-documents")

    # Whole texts move once, to their own key. Heads stay there, and only starts go on to their takers.
    givers = pairs.select(_key("this").alias("key"), "this.doc_id", "this.version", _key("next").alias("taker"), F.col("next.n_chars").alias("taker_chars"))
    given = texts.select(_key().alias("key"), "text").join(givers, "key")
    n_chars = F.length("text").cast("long")
    heads = given.select("key", "doc_id", "version", n_chars.alias("n_chars"), F.left("text", (n_chars - F.floor(n_chars / 2)).cast("int")).alias("head"))
    starts = given.select("taker", F.left("text", F.floor(F.col("taker_chars") / 2).cast("int")).alias("start"))
    starts = starts.groupBy(F.col("taker").alias("key")).agg(F.max("start").alias("start"))
    edited = heads.join(starts, "key").select("key", "doc_id", "version", "n_chars", F.concat("head", "start").alias("text"))
    edited = edited.withColumn("edited_sha256", F.sha2(F.col("text").cast("binary"), 256))
    edited = fingerprints(edited, "key", "doc_id", "version", "n_chars", "edited_sha256").withColumnRenamed("fingerprint", "edited_fingerprint")

    searched = F.col("doc_id") % SEARCHED == 0
    holders = found.groupBy("fingerprint").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("first_id"), F.coalesce(F.max(searched), F.lit(False)).alias("searched")
    )
    holders = keep_table(holders, "distinct-fingerprints")
    near = partners(holders.where("searched"), holders.select("fingerprint", "documents", "first_id"))
    near = near.withColumn("documents", F.col("documents") - (F.col("distance") == 0).cast("long")).where("documents > 0")
    partner = F.struct("distance", "first_id", F.col("other").alias("fingerprint"), "documents")
    near = near.groupBy("fingerprint").agg(F.array_sort(F.collect_list(partner)).alias("partners"))
    close = close_fingerprints(holders).unionByName(holders.where("documents > 1").select("fingerprint")).distinct()
    marked = found.join(close.withColumn("close", F.lit(True)), "fingerprint", "left").join(near, "fingerprint", "left")
    marked = marked.withColumn("partners", F.when(searched, F.coalesce("partners", F.array())))
    following = pairs.select("next.doc_id", "next.version", F.col("this.doc_id").alias("next_id"), F.col("this.version").alias("next_version"))
    others = found.select(F.col("doc_id").alias("next_id"), F.col("version").alias("next_version"), F.col("fingerprint").alias("next_fingerprint"))
    marked = marked.drop("n_chars")
    joined = _match(_match(_match(edited, marked, "doc_id", "version"), following, "doc_id", "version"), others, "next_id", "next_version")
    return joined.select(
        "doc_id",
        "version",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
        F.coalesce("close", F.lit(False)).alias("near_copy"),
        "partners",
    )


def _key(row: str | None = None) -> Column:
    """A text that names a version of a document, also where the id is null."""
    prefix = f"{row}." if row else ""
    return F.concat_ws(":", f"{prefix}version", f"{prefix}doc_id")


def _match(left: DataFrame, right: DataFrame, doc_id: str, version: str) -> DataFrame:
    """Inner join on id and version in which null ids are equal."""
    same = left[doc_id].eqNullSafe(right[doc_id]) & (left[version] == right[version])
    return left.join(right, same).drop(right[doc_id], right[version])
