"""Groups of similar documents equal those found by comparing every pair."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tarmac.llm.fingerprints import COMMON_WORDS, signatures, similar_documents

SCHEMA = "doc_id long, text string, key string, `set` string"


def classes_by_all_pairs(sets: dict[int, set], least: float) -> dict[int, int]:
    found = {d: d for d in sets}
    linked = [(a, b) for a, b in combinations(sorted(sets), 2) if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= least]
    while any(found[a] != found[b] for a, b in linked):
        for a, b in linked:
            found[a] = found[b] = min(found[a], found[b])
    return found


def made_up_texts(seed: int) -> list[str | None]:
    """Families of texts with a few words changed, one of them large, and texts of common phrases only."""
    rng = random.Random(seed)
    common = COMMON_WORDS.split()
    write = lambda n, words: [rng.choice(common) if i % 2 else f"w{rng.randrange(words)}" for i in range(n)]
    texts = []
    for size in (40, 6, 5, 4, 3, 2, 2, 1, 1, 1):
        base = write(rng.randrange(20, 160), 5_000)
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(words))
    return texts + [" ".join(write(8, 3)) for _ in range(25)] + ["", None, " \n", "one", "one", texts[0]]


@pytest.mark.parametrize("least", [0.8, 0.5])
def test_classes_equal_those_of_all_pairs(spark, least):
    rows = [(i, text, "a column of the same name", "another") for i, text in enumerate(made_up_texts(3), 5)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    sets = {r.doc_id: set(r.sigs) for r in docs.select("doc_id", signatures(F.col("text")).alias("sigs")).collect()}
    want = classes_by_all_pairs(sets, least)
    assert 10 < len(set(want.values())) < len(want) - 30
    assert dict(map(tuple, similar_documents(docs, least).collect())) == want


def test_odd_tables(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(2, "the same text", "", ""), (2, "the same text", "", ""), (None, "the same text", "", ""), (1, "the same text", "", ""), (3, None, "", "")]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (2, 1), (3, 3)]
