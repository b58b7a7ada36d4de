"""Ranked search equals scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tarmac.llm import search

DOCS = "doc_id long, text string, score string"
QUERIES = "item_id long, text string"


def plain(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    """Every (item, rank, document, score), from the formula alone."""
    lower = lambda text: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    texts = [(i, Counter(terms(text))) for i, text, *_ in docs]
    n_docs, n_terms = sum(1 for _, c in texts if c), sum(sum(c.values()) for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    items: dict = {}
    for i, text in queries:
        items.setdefault(i, Counter()).update(terms(text))
    found = set()
    for item, wanted in items.items():
        hits = []
        for i, counts in texts:
            m = 75 + 25 * sum(counts.values()) * n_docs // max(n_terms, 1)
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t, times in wanted.items() if t in counts
            )
            if score > 0:
                hits.append((-score, math.inf if i is None else i))
        found |= {(item, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(hits)[:k], 1)}
    return found


@pytest.fixture
def corpus():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "日本", "x-y", "THE"]
    text = lambda n: " ".join(rng.choice(words[: rng.choice((20, 304))]) for _ in range(n))
    docs = [(i, text(rng.choice((1, 5, 40, 400))), "s") for i in range(400)]
    docs += [(i, docs[7][1], None) for i in range(1000, 1060)]
    docs += [(None, docs[7][1], None), (5, docs[5][1], None), (2000, None, ""), (2001, "", ""), (2002, "-- ..", ""), (2003, "w1 " * 30_000, "")]
    queries = [(i, docs[i][1][:200]) for i in range(0, 60, 3)] + [(70, docs[7][1]), (71, None), (72, "unknownword"), (73, "w3 W3 the"), (73, "w4"), (None, "w9")]
    return docs, queries


def test_search_equals_plain_version(spark, corpus, monkeypatch):
    docs, queries = corpus
    monkeypatch.setattr(search, "BLOCK_TERMS", 200)
    table, asked = spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, QUERIES)
    for k in (3, 20):
        found = search.search(table, asked, k).collect()
        assert len(found) == len(set(found))
        assert set(map(tuple, found)) == plain(docs, queries, k)


def test_bounds_pass_over_buckets():
    """A threshold keeps a query from being scored in a bucket of short vectors."""
    bucket = search.Bucket(*map(search.np.array, ([1, 2], [9.0, 16.0], [0, 1], [0, 0], [3, 4])), 1)
    query = search.Query(Counter({0: 2}), search.np.array([5]), 41, 1)
    query.search(bucket)
    assert len(query.ids) == 0
    query = search.Query(Counter({0: 2}), search.np.array([5]), 40, 1)
    query.search(bucket)
    assert (query.ids.tolist(), query.scores.tolist()) == ([2], [40])


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b", "")], DOCS), spark.createDataFrame([(1, "a")], QUERIES)
    assert search.search(docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert search.search(docs, queries.limit(0)).isEmpty()
    assert search.search(docs.limit(0), queries).isEmpty()
