"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints that differ in at most 2r bits have a value between them that differs from both in at most r bits.
So every distinct fingerprint stands for all its variants within r flipped bits, and fingerprints that share a
variant are candidates. They are shuffled by variant: the leading bits of a variant choose its bucket. Most
variants of a fingerprint share few buckets, so it is sent once to each of them and the variants are made there.

All fingerprints that share a variant are linked to the smallest of them, never pair by pair. Buckets that
receive very many fingerprints, as from a large group of near copies, are split evenly by parity checks of the
variant, which any number of similar fingerprints can't unbalance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tarmac.llm.components import connected_components
from tarmac.llm.rows import packed, unpacked
from tarmac.session import shared_root

BITS = 64
#: Fingerprints per bucket aimed at, and the number from which a bucket is split.
BUCKET, CROWDED = 256, 2_000
#: A crowded bucket is split into 2**PARITIES parts.
PARITIES = 6
VARIANTS_AT_ONCE = 2_000_000
SET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    Words are divided by ASCII white space, and A-Z count as a-z. Each run of ``shingle`` words, repeats
    included, is hashed; a bit is set if it is set in over half the hashes. A text with fewer words is one run;
    one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(seed)), np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.stack([np.bincount(octets[:, i], minlength=256) for i in range(8)]) @ SET_BITS
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """``fingerprint`` of a text column as ``bigint``."""

    @F.arrow_udf("long")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(x.as_py(), shingle) for x in texts), pa.int64())

    return hash_texts(text)


def parity(values: np.ndarray) -> np.ndarray:
    """A linear check of ``PARITIES`` bits: the check of ``a ^ b`` is the check of ``a`` xor that of ``b``."""
    masks = np.random.default_rng(7).integers(0, 1 << 63, PARITIES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return sum((np.bitwise_count(values & m) & 1).astype(np.int32) << i for i, m in enumerate(masks))


@lru_cache(maxsize=64)
def flips(low: int, high: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All masks of at most ``most`` set bits from ``low`` up to ``high``, ordered by their parity, and the
    places where each parity starts."""
    masks = np.array([sum(1 << b for b in c) for n in range(most + 1) for c in combinations(range(low, high), n)], np.uint64)
    checks = parity(masks)
    order = np.argsort(checks, kind="stable")
    return masks[order], np.searchsorted(checks[order], np.arange((1 << PARITIES) + 1))


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 with edges between ``a`` and ``b``, the smallest node that each can reach."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (shorter := root[root]).tolist() != root.tolist():
            root = shorter
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def links_of_bucket(values: np.ndarray, owners: np.ndarray, held: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, smaller fingerprint) that connect all owners of equal variants.

    ``owners`` are places in the sorted fingerprints ``held``.
    """
    order = np.lexsort((owners, values))
    values, owners = values[order], owners[order]
    same = values[1:] == values[:-1]
    first = np.maximum.accumulate(np.where(np.r_[True, ~same], np.arange(len(values)), 0))
    at = np.flatnonzero(np.r_[False, same])
    a, b = owners[at], owners[first[at]]
    close = (a != b) & (np.bitwise_count(held[a] ^ held[b]) <= most_bits)
    root = _forest(len(held), a[close], b[close])
    moved = np.flatnonzero(root != np.arange(len(held)))
    return held[moved], held[root[moved]]


def similar_links(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``fp``) within ``most_bits`` bits.

    ``most_bits`` must be even: only then are all fingerprints that share a variant close enough to be linked.
    """
    if most_bits % 2:
        raise ValueError("most_bits must be even")
    radius = most_bits // 2
    n = distinct.count()
    lead = max(1, min(32, (max(n, 1) // BUCKET).bit_length()))
    suffix = BITS - lead
    crowded = distinct.groupBy(F.shiftrightunsigned("fp", suffix).alias("p")).count().where(F.col("count") > CROWDED)
    # At most one bucket in CROWDED fingerprints is crowded, so this list stays small.
    split = np.array(sorted(r.p for r in crowded.collect()), np.int64)
    parts = 1 << PARITIES

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = [(mask, int(np.bitwise_count(np.uint64(mask)))) for mask in flips(0, lead, radius)[0].astype(np.int64).tolist()]
        for batch in batches:
            held = batch.column(0).to_numpy()
            home = (held.view(np.uint64) >> np.uint64(suffix)).astype(np.int64)
            own = parity(held.view(np.uint64) & np.uint64((1 << suffix) - 1))
            for mask, used in near:
                to = home ^ mask
                many = np.isin(to, split)
                yield pa.RecordBatch.from_pydict({"bucket": to[~many], "part": np.full((~many).sum(), -1, np.int32), "fp": held[~many]})
                if many.any():
                    starts = flips(0, suffix, radius - used)[1]
                    for check in np.flatnonzero(np.diff(starts)).astype(np.int32):
                        yield pa.RecordBatch.from_pydict({"bucket": to[many], "part": own[many] ^ check, "fp": held[many]})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if not received:
            return
        bucket, part, fp = (np.concatenate(c) for c in zip(*received, strict=True))
        order = np.lexsort((part, bucket))
        bucket, part, fp = bucket[order], part[order], fp[order].view(np.uint64)
        used = np.bitwise_count((fp >> np.uint64(suffix)) ^ bucket.view(np.uint64)).astype(int)
        weight = np.array([len(flips(0, suffix, radius - u)[0]) for u in range(radius + 1)])[used]
        weight = np.where(part >= 0, weight // parts + 1, weight)
        edges = np.r_[0, np.flatnonzero((np.diff(bucket) != 0) | (np.diff(part) != 0)) + 1, len(fp)]
        total = np.r_[0, np.cumsum(weight)][edges]
        start = 0
        while start < len(edges) - 1:
            # As many whole buckets as fit in memory at once, but one at least.
            end = max(start + 1, int(np.searchsorted(total, total[start] + VARIANTS_AT_ONCE, "right")) - 1)
            s = slice(edges[start], edges[end])
            held, place = np.unique(fp[s], return_inverse=True)
            checks = parity(fp[s] & np.uint64((1 << suffix) - 1)) ^ np.maximum(part[s], 0)
            values, owners = [], []
            for u in range(radius + 1):
                masks, starts = flips(0, suffix, radius - u)
                whole = np.flatnonzero((used[s] == u) & (part[s] < 0))
                groups = [(whole, masks)] if len(whole) else []
                some = np.flatnonzero((used[s] == u) & (part[s] >= 0))
                groups += [(some[checks[some] == c], masks[starts[c]:starts[c + 1]]) for c in np.unique(checks[some])]
                for rows, own_masks in groups:
                    base = (bucket[s][rows].view(np.uint64) << np.uint64(suffix)) | (fp[s][rows] & np.uint64((1 << suffix) - 1))
                    values.append((base[:, None] ^ own_masks).ravel())
                    owners.append(np.repeat(place[rows], len(own_masks)))
            a, b = links_of_bucket(np.concatenate(values), np.concatenate(owners), held, most_bits)
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})
            start = end

    sent = distinct.select("fp").mapInArrow(send, "bucket long, part int, fp long").repartition("bucket", "part")
    return sent.mapInArrow(meet, "a long, b long").distinct()


def components(hashed: DataFrame, first: Column, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """Groups of near duplicates among rows with a fingerprint ``fp``.

    Returns the ``root`` of every distinct fingerprint, and per root the ``first`` value of its rows.
    """
    distinct = hashed.groupBy("fp").agg(F.min(first).alias("first")).checkpoint()
    roots = connected_components(similar_links(distinct, most_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")).checkpoint()
    return rooted.select("fp", "root"), rooted.groupBy("root").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4, text: str = "text") -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``fp`` and ``component_id``.

    Rows whose fingerprints differ in at most ``most_bits`` bits are linked; ``component_id`` is the smallest
    ``doc_id`` that can be reached over links, the row's own included. Equal texts have equal fingerprints and are
    linked. So are all texts without words, null included. Rows with a null ``doc_id`` take part, but never name
    a component unless there is no other row in it. An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    hashed = docs.select("doc_id", fingerprints(F.col(text), shingle).alias("fp")).checkpoint()
    rooted, named = components(hashed, F.col("doc_id"), most_bits)
    found = rooted.join(named, "root").select("fp", F.col("first").alias("component_id"))
    return hashed.join(found, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest ``doc_id``, null ids last.

    Columns stay as they are, whatever their names. Of rows that share that id, one stays, and of equal rows too. An
    empty table stays empty.
    """
    shared_root(docs.sparkSession)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("body"))
    hashed = docs.select(key.alias("key"), fingerprints(F.col("text"), shingle).alias("fp")).checkpoint()
    kept = components(hashed, F.col("key"), most_bits)[1].select("first.id", F.col("first.body").alias("body"))
    rows = packed(docs).select("row", F.col("row.doc_id").alias("id"), F.xxhash64("row.text").alias("body"))
    rows = rows.join(kept, rows["id"].eqNullSafe(kept["id"]) & (rows["body"] == kept["body"]), "left_semi")
    return unpacked(rows.dropDuplicates(["id", "body"]), docs)
