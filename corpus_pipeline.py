"""Preparation of a training corpus: from raw documents to token ids.

Every stage takes all documents that the one before it kept.  Its result is
written as Parquet to the shared folder and read back, so a lost executor never
costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm import compression_rules, jobs, line_dedup, mixing, near_dedup, word_bpe
from zonekit.llm.columns import keep_table
from zonekit.sources.tables import read_table

#: Documents with at least this many percent of their joint shingles in common are near-duplicates.
NEAR_PERCENT = 80


def apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns that a stage uses, and the others in a struct where no name can clash."""
    others = [F.col(c) for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(None).cast("boolean").alias("none"), *others).alias("others"))


def together(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """``rows`` with the columns of ``docs`` again, some of them changed."""
    others = rows.schema["others"].dataType.names
    columns = {c: F.col("others")[c] if c in others else F.col(c) for c in docs.columns} | changed
    return rows.select(*(column.alias(c) for c, column in columns.items()))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word rules and lie in the compression bands."""
    return docs.where(compression_rules.quality_verdict(F.col("text"))["kept"])


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without the lines that an earlier document holds."""
    kept = line_dedup.drop_repeated_lines(apart(docs, "doc_id", "text", "n_chars"))
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    return together(kept, docs, text=text, n_chars=F.length(text).cast(docs.schema["n_chars"].dataType))


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.one_of_each(docs, NEAR_PERCENT)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of the documents with tempered weights of sources, languages and topics."""
    described = mixing.describe_documents(apart(docs, "doc_id", "text", "source", "lang"))
    return together(mixing.mix(described, share=mixing.SAMPLE_SHARE).where("sampled"), docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding and encoding them again gives the same ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    encoded = docs.select("doc_id", "lang", "source", word_bpe.bpe_encode_checked(F.col("text"), path).alias("encoded"))
    n_tokens = F.size("encoded.token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", "encoded.token_ids", n_tokens, "encoded.same_again")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near-duplicates", near_deduplication),
    ("mixing", mixture),
    ("token encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
