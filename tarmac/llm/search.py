"""Ranked lexical search: the best documents for every query of a stated set, exactly.

A document is a vector of impacts, one per query term it holds; a query is a vector of term weights. A score is
their inner product. The vectors are ordered by length and cut into buckets. No document of a bucket can score
more than the query's length times the bucket's largest (Cauchy-Schwarz), so whole buckets are passed over once a
query has enough good hits. Inside a bucket the heaviest coordinates of a query are added up first; together with
the length of what is left they bound each document's score. What survives both bounds is scored exactly, in
integers.

The longest vectors are searched first. The scores they reach are the thresholds for all other buckets, which run
in parallel.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import shared_root

#: A-Z in lower case, all ASCII characters but letters and digits as a blank; other characters belong to terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
BLOCK_TERMS = 1_000_000
BUCKET = 2048
HEAVIEST = 8
FIRST_SHARE = 0.05
NO_ID = 2**63 - 1


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8; null has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass
class QueryBlock:
    """Some of the queries: their ids, the number of every term they use, and how often each query uses it."""

    ids: list
    numbers: dict[bytes, int]
    counts: list[Counter]

    @staticmethod
    def read(queries: DataFrame, query_id: str, text: str, most_terms: int) -> Iterator[QueryBlock]:
        """All queries in blocks of about ``most_terms`` terms. Rows that share an id are one query."""
        block = QueryBlock([], {}, [])
        rows = queries.select(F.col(query_id).alias("id"), F.col(text).alias("text")).orderBy("id").toLocalIterator()
        for key, same in groupby(rows, key=lambda row: row.id):
            words = Counter(term for row in same for term in terms_of(row.text))
            if words:
                block.ids.append(key)
                block.counts.append(Counter({block.numbers.setdefault(t, len(block.numbers)): n for t, n in words.items()}))
            if len(block.numbers) >= most_terms:
                yield block
                block = QueryBlock([], {}, [])
        if block.ids:
            yield block


@dataclass
class Weights:
    """Corpus statistics for a block of queries: documents, all their terms, and the weight of each query term."""

    documents: int
    terms: int
    weight: np.ndarray

    def impacts(self, length: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """What ``tf`` occurrences of a term count in a document of ``length`` terms."""
        norm = 100 - 25 + (25 * length * self.documents) // self.terms
        return (1_000_000_000 * tf) // (1000 * tf + 12 * norm)


def term_vectors(docs: DataFrame, numbers, doc_id: str, text: str) -> DataFrame:
    """Per document with a term: ``doc_id``, ``length`` and the query terms it holds, as numbers with counts."""

    @F.arrow_udf("struct<length: bigint, term: array<int>, tf: array<int>>")
    def count_terms(texts: pa.Array) -> pa.Array:
        known = numbers.value
        lengths, sizes, terms, counts = [], [0], [], []
        for text in texts:
            words = terms_of(text.as_py())
            found = Counter(filter(None.__ne__, map(known.get, words)))
            lengths.append(len(words))
            sizes.append(sizes[-1] + len(found))
            terms.extend(found.keys())
            counts.extend(found.values())
        listed = lambda values: pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(values, pa.int32()))
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), listed(terms), listed(counts)], ["length", "term", "tf"])

    counted = docs.select(F.col(doc_id).cast("long").alias("doc_id"), count_terms(text).alias("v"))
    return counted.select("doc_id", "v.*").where("length > 0")


def corpus_weights(vectors: DataFrame, n_terms: int) -> Weights:
    """The statistics of the whole corpus; its term table has one row per query term of the block."""
    documents, terms = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(n_terms, np.int64)
    for row in vectors.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding]
    return Weights(documents, terms, np.array(weight, np.int64))


class Query:
    """One query against the buckets of one task, with its best hits so far."""

    def __init__(self, counts: Counter, weight: np.ndarray, threshold: int, k: int):
        terms = np.fromiter(counts.keys(), np.int64, len(counts))
        value = weight[terms] * np.fromiter(counts.values(), np.int64, len(counts))
        order = np.argsort(-value, kind="stable")
        self.terms, self.value, self.k = terms[order], value[order], k
        self.length = math.sqrt((self.value.astype(float) ** 2).sum())
        self.rest = math.sqrt((self.value[HEAVIEST:].astype(float) ** 2).sum())
        self.threshold = max(threshold, 1)
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def may_reach(self, bound):
        """Whether scores up to ``bound`` count; leaves room for rounding in the bound."""
        return bound * (1 + 1e-9) + 1 >= self.threshold

    def search(self, bucket: Bucket) -> None:
        if not self.may_reach(self.length * bucket.longest):
            return
        doc, impact, value = bucket.postings(self.terms[:HEAVIEST], self.value[:HEAVIEST])
        heavy = np.bincount(doc, impact * value, bucket.size)
        left = np.sqrt(np.maximum(bucket.squared - np.bincount(doc, impact.astype(float) ** 2, bucket.size), 0))
        survives = self.may_reach(heavy + self.rest * left)
        if not survives.any():
            return
        doc, impact, value = bucket.postings(self.terms, self.value)
        scores = np.zeros(bucket.size, np.int64)
        np.add.at(scores, doc, impact * value)
        hits = np.flatnonzero(survives & (scores >= self.threshold))
        self.scores = np.concatenate([self.scores, scores[hits]])
        self.ids = np.concatenate([self.ids, bucket.ids[hits]])
        best = np.lexsort((self.ids, -self.scores))[: self.k]
        self.scores, self.ids = self.scores[best], self.ids[best]
        if len(best) == self.k:
            self.threshold = max(self.threshold, int(self.scores[-1]))


class Bucket:
    """Documents of similar length, with their impacts sorted by term."""

    def __init__(self, ids, squared, doc, term, impact, n_terms: int):
        order = np.argsort(term, kind="stable")
        self.ids, self.squared, self.size = ids, squared, len(ids)
        self.doc, self.impact = doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.longest = math.sqrt(squared.max())

    def postings(self, terms, values):
        """The documents that hold any of ``terms``, with impact and query value, one entry per term held."""
        start, n = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
        return self.doc[at], self.impact[at], np.repeat(values, n)


def read_batch(batch: pa.RecordBatch, weights: Weights):
    """The impacts of a batch of term vectors, as parallel arrays of row, term and impact."""
    column = dict(zip(batch.schema.names, batch.columns, strict=True))
    sizes = np.diff(column["term"].offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    term = column["term"].flatten().to_numpy().astype(np.int64)
    length = column["length"].to_numpy()
    return row, term, weights.impacts(length[row], column["tf"].flatten().to_numpy().astype(np.int64))


def best_hits(vectors: DataFrame, block, weights, thresholds: list[int], k: int) -> DataFrame:
    """The ``k`` best documents of each task for every query: ``query`` (its number), ``doc_id``, ``score``.

    ``vectors`` has the columns of ``term_vectors`` and ``squared``, the squared length of each vector.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = weights.value
        queries = [Query(counts, known.weight, t, k) for counts, t in zip(block.value.counts, thresholds, strict=True)]
        for whole in batches:
            for start in range(0, whole.num_rows, BUCKET):
                batch = whole.slice(start, BUCKET)
                squared = batch.column(batch.schema.get_field_index("squared")).to_numpy()
                ids = batch.column(0).fill_null(NO_ID).to_numpy()
                bucket = Bucket(ids, squared, *read_batch(batch, known), len(known.weight))
                for query in queries:
                    query.search(bucket)
        for number, query in enumerate(queries):
            ids = pa.array(query.ids, mask=query.ids == NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids), pa.int32()), ids, pa.array(query.scores)], ["query", "doc_id", "score"])

    return vectors.mapInArrow(search, "query int, doc_id long, score long")


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all hits per query, with their ``rank``."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(docs: DataFrame, block: QueryBlock, k: int, doc_id: str, text: str) -> DataFrame:
    """The ranked hits of one block of queries, with the number of the query in the block."""
    spark = docs.sparkSession
    numbers, sent = spark.sparkContext.broadcast(block.numbers), spark.sparkContext.broadcast(block)
    vectors = term_vectors(docs, numbers, doc_id, text).checkpoint()
    weights = spark.sparkContext.broadcast(corpus_weights(vectors, len(block.numbers)))

    def squared_length(length: pa.Array, term: pa.Array, tf: pa.Array) -> pa.Array:
        row, _, impact = read_batch(pa.RecordBatch.from_arrays([length, term, tf], ["length", "term", "tf"]), weights.value)
        return pa.array(np.bincount(row, impact.astype(float) ** 2, len(length)))

    measured = vectors.withColumn("squared", F.arrow_udf(squared_length, "double")("length", "term", "tf"))
    by_length = measured.where("squared > 0").checkpoint()
    cut = by_length.agg(F.percentile_approx("squared", 1 - FIRST_SHARE)).first()[0]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("squared"), F.xxhash64("doc_id")]
    buckets = lambda some: some.repartitionByRange(tasks, *order).sortWithinPartitions(*order)

    first = best_hits(buckets(by_length.where(F.col("squared") >= cut)), sent, weights, [0] * len(block.ids), k)
    first = ranked(first, k).checkpoint()
    thresholds = [0] * len(block.ids)
    for row in first.where(F.col("rank") == k).select("query", "score").collect():
        thresholds[row.query] = row.score
    others = best_hits(buckets(by_length.where(F.col("squared") < cut)), sent, weights, thresholds, k)
    return ranked(first.drop("rank").union(others), k)


def search(
    docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every query: ``query_id``, ``rank``, ``doc_id``, ``score``.

    Equal scores rank by ascending document id, null ids last; ids must be whole numbers. Each row of ``docs`` is a
    document, so repeated rows are ranked one by one. Query rows that share an id are one query with the terms of
    all. Null texts have no terms; a query or document without terms has no hits. Queries are taken in blocks of
    ``BLOCK_TERMS`` terms, each of which is sent to all tasks.
    """
    spark = docs.sparkSession
    shared_root(spark)
    kind = queries.schema[query_id].dataType
    found = []
    for block in QueryBlock.read(queries, query_id, text, BLOCK_TERMS):
        ids = spark.createDataFrame(list(enumerate(block.ids)), f"query int, `{query_id}` {kind.simpleString()}")
        hits = search_block(docs, block, k, doc_id, text).join(F.broadcast(ids), "query")
        found.append(hits.select(F.col(f"`{query_id}`"), F.col("rank").cast("int").alias("rank"), F.col("doc_id").alias(doc_id), "score"))
    if found:
        return reduce(DataFrame.union, found)
    return spark.createDataFrame([], f"`{query_id}` {kind.simpleString()}, rank int, `{doc_id}` long, score long")
