"""Token ids and decoded texts equal those of the tokenizers library."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS, prose
from zonekit.llm.word_bpe import WordBpe, bpe_decode, bpe_encode


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def own(path):
    with open(path, encoding="utf-8") as file:
        return WordBpe(file.read())


def test_whole_texts(odd_docs, path, library):
    ids = bpe_encode(F.col("text"), path)
    rows = odd_docs.select("text", ids.alias("ids")).withColumn("decoded", bpe_decode(F.col("ids"), path)).collect()
    assert len(rows) == len(ODD_TEXTS) + 3
    for row in rows:
        wanted = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == wanted
        assert row.decoded == library.decode(wanted, skip_special_tokens=False)


def test_no_rows(no_docs, path):
    assert no_docs.select(bpe_encode(F.col("text"), path)).count() == 0


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text("abehlnorstu'’0123 <|>.ÅßΣσİǅ\t", max_size=60))
def test_any_text(own, library, text):
    assert own.encode([text])[0].as_py() == library.encode(text, add_special_tokens=False).ids


def test_special_tokens_written_in_a_text(own, library):
    for text in ("<|startoftext|>a b<|endoftext|>", "x<|endoftext|>", prose(5, 60) + "<|endoftext|>y"):
        assert own.encode([text])[0].as_py() == library.encode(text, add_special_tokens=False).ids
