"""Mixing of a corpus to target weights by iterative proportional fitting.

Token counts are summed in cells of source, language and topic.  The cells are
scaled to the target share of every source, then of every language, then of
every topic, again and again, until all three hold.  Documents are then sampled
with the probability that their cell needs for a sample of the wanted size.  Cells
too rare for their share are taken whole, and the others make up the size.  All
steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.llm.columns import keep_table

MARGINS = ("source", "lang", "topic")
#: Target shares are natural shares to this power: large groups are toned down.
TEMPERATURE = 0.7
TOLERANCE = 1e-3
#: Share of all tokens that a sampled corpus holds unless another is asked for.
SAMPLE_SHARE = 0.5
#: A target is missed when the sample lacks more than this part of it.
MISSED = 0.01
MAX_ROUNDS = 25
TOPICS = 8
#: Shorter words say little about a topic.
TOPIC_WORD_CHARS = 5
UNKNOWN = "unknown"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def describe_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``topic``, for corpora without a topic model; they replace columns of these names.

    Tokens are words.  Long words are hashed into a few topics and the one with
    most words wins, the lowest on a tie; a document without long words has topic 0.
    """
    words = F.filter(F.split(F.coalesce("text", F.lit("")), WHITE_SPACE), lambda w: w != "")
    hashes = F.transform(
        F.filter("_words", lambda w: F.length(w) >= TOPIC_WORD_CHARS), lambda w: F.pmod(F.xxhash64(w), F.lit(TOPICS)).cast("int")
    )

    def count(topic: int) -> Column:
        return F.struct(F.size(F.filter("_hashes", lambda h: h == topic)).alias("n"), F.lit(-topic).alias("t"))

    return (
        docs.withColumn("_words", words)
        .withColumn("n_tokens", F.size("_words").cast("long"))
        .withColumn("_hashes", hashes)
        .withColumn("topic", (-F.array_max(F.array(*map(count, range(TOPICS))))["t"]).cast("string"))
        .drop("_words", "_hashes")
    )


def tempered_targets(cells: DataFrame, margin: str) -> DataFrame:
    """Target share of each value of a margin: its natural share, tempered."""
    totals = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    powered = totals.select(margin, F.pow("tokens", F.lit(TEMPERATURE)).alias("power"))
    total = powered.agg(F.sum("power")).first()[0] or 1.0
    return powered.select(margin, (F.col("power") / total).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``weight``, the share of tokens that meets all target shares.

    ``targets`` has a table of value and ``target`` for each margin.  A value
    without a target, and a cell without tokens, gets no weight.  Where the
    targets contradict each other the last margin holds.
    """
    cells = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    targets = {margin: keep_table(table, f"{margin}-targets") for margin, table in targets.items()}
    for _ in range(MAX_ROUNDS):
        cells = cells.withColumn("_off", F.lit(0.0))
        for margin, target in targets.items():
            now = cells.groupBy(margin).agg(F.sum("weight").alias("_now"))
            factors = now.join(target, margin).select(margin, (F.col("target") / F.col("_now")).alias("_factor"))
            cells = cells.join(factors, margin).withColumns(
                {"weight": F.col("weight") * F.col("_factor"), "_off": F.greatest("_off", F.abs(F.col("_factor") - 1))}
            )
            cells = cells.drop("_factor")
        cells = keep_table(cells, "raked-cells")
        worst = cells.agg(F.max("_off")).first()[0] or 0.0
        cells = cells.drop("_off")
        if worst < TOLERANCE:
            break
    return cells


def chance(doc_id: Column, text: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on the document and the seed alone."""
    return F.pmod(F.xxhash64(doc_id, text, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def common_scale(cells: DataFrame, share: float | None) -> float:
    """The factor on weights that gives the expected tokens of each cell, at most all it has.

    With it the sample is expected to hold ``share`` of all tokens.  Without a
    share it is the largest factor that no cell is too rare for.
    """
    total, highest = cells.agg(F.sum("tokens"), F.max(F.col("weight") / F.col("tokens"))).first()
    if not total or share is None:
        return 1 / (highest or 1.0)
    scale = 0.0
    while True:
        whole = F.col("weight") * scale >= F.col("tokens")
        taken, weight = cells.agg(F.sum(F.when(whole, F.col("tokens"))), F.sum(F.when(~whole, F.col("weight")))).first()
        following = (share * total - (taken or 0)) / weight if weight else scale
        if following <= scale * (1 + 1e-9):
            return scale
        scale = following


def missed_targets(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``missed``, the margins whose target the sample falls short of for the cell's value.

    ``cells`` needs ``tokens`` and ``probability``.
    """
    expected = F.sum(F.col("tokens") * F.col("probability"))
    total = cells.agg(expected).first()[0] or 1.0
    for margin, target in targets.items():
        shares = cells.groupBy(margin).agg((expected / total).alias("_share")).join(target, margin)
        short = shares.select(margin, (F.col("_share") < F.col("target") * (1 - MISSED)).alias(f"_short_{margin}"))
        cells = cells.join(short, margin)
    names = F.array(*(F.when(F.col(f"_short_{m}"), F.lit(m)) for m in targets))
    return cells.withColumn("missed", F.array_compact(names)).drop(*(f"_short_{m}" for m in targets))


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0, share: float | None = None) -> DataFrame:
    """``docs`` with the ``weight`` of its cell, ``probability``, ``sampled`` and ``missed``.

    ``docs`` needs ``doc_id``, ``text``, ``n_tokens`` and the three margins; a null
    value of a margin counts as "unknown".  The sample is expected to hold ``share``
    of the tokens that have a target, each document at most once.  Cells too rare for
    their weight have probability 1, and ``missed`` lists the margins whose target
    the document's value therefore falls short of.  Without a share the sample is the
    largest one that meets all targets, which a single rare value can make very
    small.  Documents without tokens are never sampled.  The new columns replace any
    of the same name.
    """
    keys = {f"_{m}": F.coalesce(F.col(m).cast("string"), F.lit(UNKNOWN)) for m in MARGINS}
    named = docs.withColumns(keys)
    cells = named.groupBy(*(F.col(f"_{m}").alias(m) for m in MARGINS)).agg(F.sum("n_tokens").alias("tokens"))
    cells = keep_table(cells, "token-cells")
    targets = targets or {m: tempered_targets(cells, m) for m in MARGINS}
    fitted = rake(cells, targets)
    scale = common_scale(fitted, share)
    rates = fitted.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * scale / F.col("tokens")))
    rates = keep_table(missed_targets(rates, targets), "sampling-rates")
    rates = rates.select(*(F.col(c).alias(f"_{c}") for c in (*MARGINS, "weight", "probability", "missed")))
    probability = F.when(F.col("n_tokens") > 0, F.coalesce("_probability", F.lit(0.0))).otherwise(F.lit(0.0))
    return (
        named.join(rates, list(keys), "left")
        .withColumn("weight", F.coalesce("_weight", F.lit(0.0)))
        .withColumn("probability", probability)
        .withColumn("sampled", chance(F.col("doc_id"), F.col("text"), seed) < F.col("probability"))
        .withColumn("missed", F.coalesce("_missed", F.array().cast("array<string>")))
        .drop(*keys, "_weight", "_probability", "_missed")
    )
