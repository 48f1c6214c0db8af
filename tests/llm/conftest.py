"""Small tables of documents with everything that real ones may hold."""

from __future__ import annotations

import random

import pytest

DDL = "doc_id long, text string, lang string, source string, n_chars long, version string, _doc int, weight double"


VOCABULARY = ["".join(random.Random(i).choices("aeioubdklmnrst", k=2 + i % 8)) for i in range(3_000)]


def prose(seed: int, words: int) -> str:
    """Made-up prose of a few thousand different words."""
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choices(VOCABULARY, k=12)).capitalize() + "." for _ in range(words // 12))


def row(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, len(text or ""), "v1", 7, 0.5


ODD_TEXTS = [
    None,
    "",
    "\n\n",
    "one",
    "Only four words here",
    "Ünï códe ß Σίσυφος \U0001f600 " * 3,
    "A line that repeats\r\n  a LINE that repeats  \nshort\nshort",
    "a line that repeats",
    "\x00control\x1f and no-break space",
    prose(1, 300),
    prose(1, 300) + " end",
    prose(2, 30_000),
]


@pytest.fixture(scope="session")
def odd_docs(as_table):
    """Nulls, empty, short, very long and repeated texts, a repeated row, and names that operators use themselves."""
    rows = [row(i + 1, text) for i, text in enumerate(ODD_TEXTS)]
    return as_table([*rows, rows[6], rows[9], row(99, prose(3, 200), None, None)], DDL)


@pytest.fixture(scope="session")
def no_docs(as_table):
    return as_table([], DDL)
