"""Exact removal of long passages that occur earlier in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document with a smaller id, or
before it in the same one. To bring equal strings together without shuffling one row per byte, each string is filed
under its anchor: the place in it where a hash of ``GRAM`` bytes is smallest. Equal strings have equal anchors, and
neighbouring strings mostly share one, so a text falls into chunks of about 40 strings with a common anchor.

1. Anchors are counted. Those that occur once can't belong to a repeated string. The others are marked in a bitmap of
   fixed size; it may let some single ones pass, which costs time but changes no result.
2. The chunks under marked anchors are shuffled by anchor, equal ones of a batch as one row. Each task builds a run-length
   index of its chunks, reads their matching statistics along them and marks matches of ``LENGTH`` bytes or more. Each
   distinct chunk is returned with its first place and the strings that are new there.
3. All places of those chunks are joined to them and turned into spans of bytes to remove, which are joined to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tarmac.llm.run_length_index import RunLengthIndex
from tarmac.session import shared_root

LENGTH, GRAM = 100, 16
#: The bitmap has 2**BITMAP_BITS bits: 32 MB, whatever the corpus.
BITMAP_BITS = 28
#: Positions are kept in the low bits of a hash, so longer texts are read in stretches.
PLACE_BITS = 24
#: Chunks of whole anchors are indexed together up to this size.
BYTES_AT_ONCE = 500_000
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place on."""
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    mixed = (words[:-8] * MIX[0]) ^ ((words[8:] + MIX[2]) * MIX[1])
    mixed ^= mixed >> np.uint64(29)
    mixed *= MIX[2]
    return mixed ^ (mixed >> np.uint64(32))


def chunks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of a text by anchor: per chunk the hash at its anchor, its first string and their number."""
    keys, starts, counts = [], [], []
    stretch = (1 << PLACE_BITS) - LENGTH
    for base in range(0, max(len(data) - LENGTH + 1, 0), stretch):
        grams = gram_hashes(data[base : base + stretch + LENGTH - 1])
        low = np.uint64((1 << PLACE_BITS) - 1)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        width, span = LENGTH - GRAM + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        rest = width - span
        least = np.minimum(least[: len(least) - rest], least[rest:])
        anchor = (least & low).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        keys.append(grams[anchor[first]])
        starts.append(first + base)
        counts.append(np.diff(np.r_[first, len(anchor)]))
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(keys), np.concatenate(starts), np.concatenate(counts)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, np.ndarray]]:
    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        raw = (text.as_py() or "").encode()
        yield doc, raw, np.frombuffer(raw, np.uint8)


def compare_chunks(contents: list[bytes], docs: np.ndarray, starts: np.ndarray) -> list[list[int]]:
    """Per chunk at (doc, start) the places of its strings that occur in no chunk at an earlier place."""
    neighbour, length = RunLengthIndex.build(contents).matching_statistics()
    # Equal strings lead to one of them, the first in suffix order.
    lead = np.where(length >= LENGTH, neighbour, np.arange(len(length)))
    while not np.array_equal(further := lead[lead], lead):
        lead = further
    matched = np.flatnonzero(length >= LENGTH)
    shared = np.unique(np.r_[matched, lead[matched]])
    sizes = np.array([len(c) for c in contents])
    begins = np.cumsum(sizes) - sizes
    owner = np.searchsorted(begins, shared, "right") - 1
    doc, place, group = docs[owner], starts[owner] + shared - begins[owner], lead[shared]
    order = np.lexsort((place, doc, group))
    opens = np.r_[True, group[order][1:] != group[order][:-1]][: len(order)]
    first = order[np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
    new = np.ones(len(length), bool)
    new[shared[order]] = (doc[first] == doc[order]) & (place[first] == place[order])
    return [np.flatnonzero(new[b : b + n - LENGTH + 1]).tolist() for b, n in zip(begins.tolist(), sizes.tolist(), strict=True)]


def place_id() -> Column:
    """A document's place in the order that tells which passage is the earlier one. Texts without an id come last."""
    return F.coalesce(F.col("doc_id"), F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 61)))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document with repeated passages its ``doc_id`` and ``spans``, pairs (from, to) of byte places that may overlap."""
    spark = docs.sparkSession
    texts = docs.select(place_id().alias("doc_id"), "text")

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chunks(data)[0] for _, _, data in _texts(batch)]
            keys, n = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": np.minimum(n, 2).astype(np.int8)})

    counted = texts.mapInArrow(count_anchors, "key long, n byte").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    slot = F.col("key").bitwiseAND((1 << BITMAP_BITS) - 1)
    words = counted.groupBy(F.shiftright(slot, 5).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 31 as int))")).alias("bits"))
    marked = np.zeros(1 << (BITMAP_BITS - 5), np.uint32)
    table = words.toArrow()
    marked[table["word"].to_numpy()] = table["bits"].to_numpy().astype(np.uint32)
    bitmap = spark.sparkContext.broadcast(marked)

    def candidates(data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        keys, starts, counts = chunks(data)
        at = keys & np.uint64((1 << BITMAP_BITS) - 1)
        hit = (bitmap.value[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & 1 == 1
        return zip(keys[hit].view(np.int64).tolist(), starts[hit].tolist(), counts[hit].tolist(), strict=True)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bytes, tuple] = {}
            for doc, raw, data in _texts(batch):
                for key, start, n in candidates(data):
                    content = raw[start : start + n + LENGTH - 1]
                    known = seen.get(content)
                    seen[content] = (key, doc, start, False) if known is None else (key, *min(known[1:3], (doc, start)), True)
            key, doc, start, again = zip(*seen.values(), strict=True) if seen else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(again, pa.bool_()), pa.array(seen, pa.binary())], ["key", "doc", "start", "again", "content"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        received = pa.Table.from_batches(batches).sort_by("key").combine_chunks()
        keys = received["key"].to_numpy()
        edges = np.r_[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]), len(keys)]
        size = np.r_[0, np.cumsum(pc.binary_length(received["content"]).to_numpy())][edges]
        at = 0
        while at < len(edges) - 1:
            end = max(at + 1, int(np.searchsorted(size, size[at] + BYTES_AT_ONCE, "right")) - 1)
            part = received.slice(edges[at], edges[end] - edges[at])
            at = end
            contents, doc, start = part["content"].to_pylist(), part["doc"].to_numpy(), part["start"].to_numpy()
            first: dict[bytes, int] = {}
            again = set()
            for i in np.lexsort((start, doc)).tolist():
                if first.setdefault(contents[i], i) != i or part["again"][i].as_py():
                    again.add(contents[i])
            rows = list(first.values())
            own = [contents[i] for i in rows]
            new = compare_chunks(own, doc[rows], start[rows])
            told = [i for i, c in enumerate(own) if c in again or len(new[i]) < len(c) - LENGTH + 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxh3_64_intdigest(own[i]) - (1 << 63) for i in told], pa.int64()), pa.array(doc[rows][told]), pa.array(start[rows][told]),
                 pa.array([new[i] for i in told], pa.list_(pa.int32()))], ["chunk", "doc", "first", "new"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, start, n, xxh3_64_intdigest(raw[start : start + n + LENGTH - 1]) - (1 << 63)) for doc, raw, data in _texts(batch) for _, start, n in candidates(data)]
            doc, start, n, chunk = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc, start, n, chunk)], ["doc_id", "start", "n", "chunk"])

    known = texts.mapInArrow(send, "key long, doc long, start long, again boolean, content binary").repartition("key")
    known = known.mapInArrow(meet, "chunk long, doc long, first long, new array<int>")
    found = texts.mapInArrow(places, "doc_id long, start long, n long, chunk long").join(known, "chunk")
    is_first = (F.col("doc_id") == F.col("doc")) & (F.col("start") == F.col("first"))
    every = F.sequence(F.lit(0), F.col("n").cast("int") - 1)
    old = F.when(is_first, F.array_except(every, "new")).otherwise(F.array(F.lit(0), F.col("n").cast("int") - 1))
    # Old strings of one chunk overlap, unless new ones lie between them: then each is a span of its own.
    whole = F.array(F.struct(F.col("start").alias("from"), (F.col("start") + F.col("n") - 1 + LENGTH).alias("to")))
    single = F.transform(old, lambda i: F.struct((F.col("start") + i).alias("from"), (F.col("start") + i + LENGTH).alias("to")))
    spans = found.select("doc_id", F.when(is_first, single).otherwise(whole).alias("s")).where(F.size("s") > 0)
    return spans.groupBy("doc_id").agg(F.flatten(F.collect_list("s")).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``kept``, the bytes that stay, and ``removed``, the spans that go.

    ``removed`` lists (from, to) byte places in order, without overlaps or gaps of length 0. Null and empty texts keep no
    bytes. Rows that share a ``doc_id`` count as one document, so they don't remove each other's text; so do equal texts
    without an id. An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    spans = repeated_spans(docs).withColumnRenamed("doc_id", "_doc")

    @F.arrow_udf("struct<kept: binary, removed: array<struct<`from`: bigint, `to`: bigint>>>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, removed = [], []
        for x, s in zip(texts, found, strict=True):
            raw, merged = (x.as_py() or "").encode(), []
            for start, end in sorted((y["from"], y["to"]) for y in s.as_py() or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *[e for span in merged for e in span], len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"from": a, "to": b} for a, b in merged])
        kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kind)], ["kept", "removed"])

    joined = docs.select("doc_id", "text").join(spans, place_id() == F.col("_doc"), "left")
    return joined.select("doc_id", "text", cut("text", "spans").alias("c")).select("doc_id", "text", "c.*")
