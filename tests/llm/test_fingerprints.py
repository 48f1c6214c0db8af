"""Fingerprints of whole and edited texts, and the search for close ones."""

from __future__ import annotations

import hashlib
import random

from tests.llm.conftest import DDL, ODD_TEXTS, prose, row
from zonekit.llm.simhash import close_fingerprints, compare_with_edits, partners


def test_edits_take_the_start_of_the_next_document(odd_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.select("doc_id", "text").collect()}
    ids = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in compare_with_edits(odd_docs).collect()}
    assert found.keys() == texts.keys()
    for doc_id, following in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, half = texts[doc_id], len(texts[doc_id]) // 2
        edited = text[: len(text) - half] + texts[following][:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert row.near_edited == 1 or row.fingerprint != row.edited_fingerprint
    assert found[1].fingerprint == found[2].fingerprint  # null and empty
    assert found[11].near_next > 0.9  # one more word than the next document
    assert len(ODD_TEXTS) + 1 == len(found)


def test_no_documents(no_docs):
    assert compare_with_edits(no_docs).count() == 0


def test_close_fingerprints_equal_brute_force(spark):
    rng = random.Random(2)
    numbers = [rng.getrandbits(128) for _ in range(60)]
    for number in numbers[:40]:
        changed = number
        for bit in rng.sample(range(128), rng.randint(1, 6)):
            changed ^= 1 << bit
        numbers.append(changed)
    rows = spark.createDataFrame([(f"{n:032x}",) for n in numbers], "fingerprint string")
    for radius in (1, 2, 3):
        wanted = {f"{a:032x}" for a in numbers if any(0 < (a ^ b).bit_count() <= radius for b in numbers)}
        assert {r.fingerprint for r in close_fingerprints(rows, radius).collect()} == wanted


def test_partners_equal_brute_force(spark):
    rng = random.Random(3)
    numbers = [0, (1 << 128) - 1, *(rng.getrandbits(128) for _ in range(40))]
    for number in numbers[:]:
        for _ in range(3):
            numbers.append(number ^ sum(1 << bit for bit in rng.sample(range(128), rng.randint(1, 14))))
    rows = spark.createDataFrame([(f"{n:032x}",) for n in numbers], "fingerprint string")
    for radius in (0, 3, 8, 11):
        wanted = [(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in numbers[::2] for b in numbers if (a ^ b).bit_count() <= radius]
        searched = spark.createDataFrame([(f"{n:032x}",) for n in numbers[::2]], "fingerprint string")
        assert sorted(tuple(r) for r in partners(searched, rows, radius).collect()) == sorted(wanted)


def test_searched_documents_name_exact_and_near_copies(as_table):
    text = prose(5, 600)
    words = text.split(" ")
    words[100:500:50] = prose(7, 12).split(" ")[:8]
    docs = [row(20, text), row(21, text), row(22, text), row(23, " ".join(words)), row(40, prose(6, 600))]
    found = {r.doc_id: r for r in compare_with_edits(as_table(docs, DDL)).collect()}
    exact, near = found[20].partners
    assert (exact.distance, exact.first_id, exact.fingerprint, exact.documents) == (0, 20, found[20].fingerprint, 2)
    assert near.distance > 3 and (near.first_id, near.fingerprint, near.documents) == (23, found[23].fingerprint, 1)
    assert found[40].partners == [] and found[21].partners is None
    assert found[21].near_copy and not found[40].near_copy
