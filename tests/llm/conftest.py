"""Small document tables, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, block string"
SYLLABLES = {"en": ["the", "ing", "tion", "er", "wh", "and", "ly"], "xx": ["qua", "zho", "ñu", "kré", "oo", "ip", "ské"]}


def invent(seed: int, words: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Near and exact copies, shared passages, nulls, blanks, repeated rows and ids, a very long text."""
    base, passage = invent(1, 120), invent(2, 20)
    rows = [(i, invent(100 + i, 30 + 5 * i), "en", f"s{i % 3}", "x") for i in range(12)]
    for i in range(20, 34):
        changed = base.split(" ")
        changed[i] = "changed" + str(i)
        rows.append((i, " ".join(changed), "en", "s0", None))
    rows += [(40, base, "en", "s0", "x"), (41, base.upper(), None, None, "x"), (42, "  " + base.replace(" ", "\n\t"), "en", "s1", "x")]
    rows += [(50, invent(3, 15) + " " + passage + " end", "en", "s2", "x"), (51, passage, "en", "s2", "x"),
             (52, invent(4, 5000) + " " + passage, "en", "s2", "x")]
    rows += [(60, None, "en", "s1", "x"), (61, "", "en", "s1", "x"), (62, " \n ", None, "s1", "x"), (63, "one", "en", "s1", "x"),
             (64, "one", "en", "s1", "x"), (65, "é ß 漢字", "xx", None, "x"), (None, base, "en", "s0", "x"),
             (None, None, None, None, None), (5, invent(105, 55), "en", "s2", "x"), (51, passage, "en", "s2", "x")]
    return rows


@pytest.fixture()
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
