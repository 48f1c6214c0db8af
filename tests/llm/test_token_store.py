"""The token store against the tokenizers library and plain lists."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from zonekit.llm import token_store
from zonekit.llm.jobs import END_ID, TOKENIZER_FILE


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def ids_of(rows):
    return [(r.doc_id, r.copy, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in sorted(rows, key=lambda r: r.start)]


def test_ids_come_back_in_order_of_documents(spark, odd_docs, tokenizer_file):
    store = token_store.write_tokens(odd_docs, tokenizer_file, END_ID, part_keys=4)
    found = ids_of(token_store.read_tokens(token_store.stored_keys(spark, store), store).collect())
    library = Tokenizer.from_file(tokenizer_file)
    texts = sorted((r.doc_id, r.text or "") for r in odd_docs.collect())
    assert [f[0] for f in found] == [doc_id for doc_id, _ in texts]
    start = 0
    for (_, _, begins, ids), (_, text) in zip(found, texts, strict=True):
        assert begins == start
        assert ids == [*library.encode(text, add_special_tokens=False).ids, END_ID]
        start += len(ids)
    assert {(f[0], f[1]) for f in found if f[1]} == {(7, 1), (10, 1)}  # the repeated rows


def test_single_keys(spark, as_table, odd_docs, tokenizer_file):
    store = token_store.write_tokens(odd_docs, tokenizer_file, END_ID)
    keys = as_table([(99, 0), (99, 1), (4, 0), (4, 0), (-5, 0), (None, 0)], "doc_id long, copy long")
    assert sorted(r.doc_id for r in token_store.read_tokens(keys, store).collect()) == [4, 4, 99]


def test_null_ids_and_no_documents(spark, as_table, no_docs, tokenizer_file):
    docs = as_table([(None, "b"), (3, "c"), (None, None)], "doc_id long, text string")
    store = token_store.write_tokens(docs, tokenizer_file, END_ID)
    found = ids_of(token_store.read_tokens(token_store.stored_keys(spark, store), store).collect())
    assert [f[:2] for f in found] == [(None, 0), (None, 1), (3, 0)]
    empty = token_store.write_tokens(no_docs, tokenizer_file, END_ID)
    assert token_store.read_tokens(token_store.stored_keys(spark, empty), empty).collect() == []


def test_perfect_hash_numbers_every_key_once():
    codes = np.random.default_rng(1).integers(0, 1 << 63, (50_000, 2), dtype=np.uint64)
    built = token_store.PerfectHash.build(codes)
    assert sorted(built.numbers(codes)) == list(range(len(codes)))
    assert 64 * len(built.words) < 5 * len(codes)
    with pytest.raises(ValueError):
        token_store.PerfectHash.build(np.concatenate([codes, codes[:1]]))


def test_encoder_equals_the_library_on_odd_texts(tokenizer_file, monkeypatch):
    texts = ["<|ENDOFTEXT|> A<|endoftext|>b. ...", "I'm don't O'Neil's ca.t ... x.,y \u00aa\u00b5m \u00df \u1e9e \u0130 \u03a3\u03b1\u03c2 a\u0301 \x85a\x1cb\xa0c", "a.'s re've!? 12.5, \u00d7a x\u00f7"]
    monkeypatch.setattr(token_store, "REMEMBERED", 8)
    monkeypatch.setattr(token_store, "GROUP_CHARS", 20)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = token_store.ChunkEncoder(file.read(), END_ID)
    library = Tokenizer.from_file(tokenizer_file)
    wanted = [[*library.encode(text, add_special_tokens=False).ids, END_ID] for text in texts * 2]
    assert [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(texts * 2)] == wanted


def test_encoder_remembers_what_it_used_lately(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED", 4)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = token_store.ChunkEncoder(file.read(), END_ID)
    encoder.encode(["one two three"])
    encoder.encode(["four five"])
    learn, asked = encoder._learn, []
    monkeypatch.setattr(encoder, "_learn", lambda chunks: (asked.append(set(chunks)), learn(chunks)))
    encoder.encode(["one six"])
    assert asked == [{"six"}]
