"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm import compression_rules, lexical_search, line_dedup, mixing, near_dedup, page_text, rule_classifier, secrets, simhash, token_store, toxicity, word_bpe
from zonekit.sources.tables import read_table

#: File in the folder named by ``TOKENIZER_DIR`` that texts are encoded with.
TOKENIZER_FILE = "word_bpe_49k.json"
#: Token id that ends each stored document.
END_ID = 2


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability of every document for a corpus with tempered sources, languages and topics."""
    docs = mixing.describe_documents(read_table(spark, data_dir, "documents"))
    mixed = mixing.mix(docs, share=mixing.SAMPLE_SHARE)
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "weight", "probability", "sampled", "missed")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = docs.select("doc_id", word_bpe.bpe_round_trip(F.col("text"), path).alias("found")).select("doc_id", "found.*")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a version half replaced by the next document."""
    return simhash.compare_with_edits(read_table(spark, data_dir, "documents")).drop("version")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them repeat an earlier document's, and a digest of the rest."""
    found = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", _digest(F.col("kept_text")).alias("kept_sha256"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    spans = secrets.secret_spans(F.col("text")).alias("found")
    found = read_table(spark, data_dir, "documents").select("doc_id", spans)

    def listed(array: Column) -> Column:
        return F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in secrets.KINDS),
        _digest(listed(F.filter("found", lambda s: s["kind"] != "novel"))).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the table of labels."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether the document stands for its group."""
    found = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the table of labels."""
    return rule_classifier.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the compression-band verdict of every document."""
    verdict = compression_rules.quality_verdict(F.col("text")).alias("verdict")
    return read_table(spark, data_dir, "documents").select("doc_id", verdict).select("doc_id", "verdict.*")


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the store they were written to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    store = token_store.write_tokens(read_table(spark, data_dir, "documents"), path, END_ID)
    found = token_store.read_tokens(token_store.stored_keys(spark, store), store)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to every benchmark item, to see which items the corpus gives away."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
