"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text is cut into groups; all
tokens of a group's two sides are linked. A pair of ids that is linked in many documents is a good translation.

Each distinct text is tokenised and aligned once, whatever the number of its copies; copies count through their
number. The measures are then joined to all documents by a digest of the text. Pairs that occur in very many
texts, at most ``COMMON_PAIRS``, are sent to every task; only the others are shuffled to look up their counts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.bpe import byte_letters
from tarmac.session import shared_root

COMMON_PAIRS = 300_000
TEXT_AT_ONCE = 1 << 20
#: The split pattern of byte-level BPE vocabularies, without backtracking in long runs.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
ALIGNED = (
    "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "a array<int>, b array<int>, links array<long>"
)


class Slices:
    """Byte strings by number, in one buffer, so that a whole sequence of them is put together at once."""

    def __init__(self, items: list[bytes]):
        self.size = np.array([len(x) for x in items], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.buffer = np.frombuffer(b"".join(items), np.uint8)

    def join(self, numbers: np.ndarray) -> np.ndarray:
        size = self.size[numbers]
        return self.buffer[np.arange(size.sum()) + np.repeat(self.start[numbers] - np.cumsum(size) + size, size)]


def occurrences(keys: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``keys``, sorted, and how often each occurs or the sum of its weights."""
    if weight is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(weight[order], first) if len(first) else weight


class TokenizerPair:
    """A byte-level BPE vocabulary (``tokenizers`` JSON) and a sentencepiece BPE model, over the same texts.

    Both see the text after one blank, which the second adds by itself. Strings of special tokens are plain text.
    """

    def __init__(self, byte_level_path: str, pieces_path: str):
        with open(byte_level_path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, added = byte_letters(), {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        piece = lambda i: bytes([int(self.second.id_to_piece(i)[1:-1], 16)]) if self.second.is_byte(i) else self.second.id_to_piece(i).replace("▁", " ").encode()
        b_bytes = [piece(i) for i in range(self.second.get_piece_size())]
        self.a, self.b = Slices(a_bytes), Slices(b_bytes)
        # Ids as decimal text, with each of the marks that can follow them.
        self.n_a, self.n_b = len(a_bytes), len(b_bytes)
        self.written = Slices([b"%d%s" % (i, mark) for mark in (b",", b"|") for i in range(self.n_a)]
                              + [b"%d%s" % (i, mark) for mark in (b",", b";") for i in range(self.n_b)])

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """The columns of ``ALIGNED`` after ``copies`` for some texts; ``pairs`` tells how many pairs each has."""
        whole = [(" " + text).encode() for text in texts]
        a_ids = [np.array(self.first.encode_ordinary(" " + text), np.int64) for text in texts]
        b_ids = [np.array(ids, np.int64) for ids in self.second.encode(texts, num_threads=1)]
        for i, text in enumerate(whole):
            if text == b" " or self.a.join(a_ids[i]).tobytes() != text or self.b.join(b_ids[i]).tobytes() != text:
                a_ids[i] = b_ids[i] = np.empty(0, np.int64)
        n_a, n_b = np.array(list(map(len, a_ids))), np.array(list(map(len, b_ids)))
        of_a, of_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)

        # All texts of the call form one run of bytes; each of them ends with a common boundary.
        a_end, b_end = np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b])
        cuts = a_end[np.isin(a_end, b_end, assume_unique=True)]
        a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        in_a, in_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        text_of = of_a[np.cumsum(in_a) - 1]
        per_text = lambda x: np.bincount(text_of, x, len(texts)).astype(np.int64)

        # Equal tokens of a group are counted before they are paired, so long runs of one token stay small.
        (a_key, a_n), (b_key, b_n) = occurrences(a_group * self.n_a + a), occurrences(b_group * self.n_b + b)
        sides = np.bincount(b_key // self.n_b, minlength=len(cuts))
        partners = sides[a_key // self.n_a]
        left = np.repeat(np.arange(len(a_key)), partners)
        first = (np.cumsum(sides) - sides)[a_key // self.n_a]
        right = np.arange(len(left)) + np.repeat(first - np.cumsum(partners) + partners, partners)
        pair = a_key[left] % self.n_a * self.n_b + b_key[right] % self.n_b
        key, links = occurrences(text_of[a_key[left] // self.n_a] * (self.n_a * self.n_b) + pair, a_n[left] * b_n[right])
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": per_text(np.ones(len(cuts))), "n_links": per_text(in_a * in_b),
            "groups_sha256": self.digests(a, b, a_group, b_group, in_a, in_b, n_a + n_b),
            "a": key % (self.n_a * self.n_b) // self.n_b, "b": key % self.n_b, "links": links,
            "pairs": np.bincount(key // (self.n_a * self.n_b), minlength=len(texts)),
        }

    def digests(self, a, b, a_group, b_group, in_a, in_b, n_tokens) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``; empty for a text without tokens."""
        last_a, last_b = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
        numbers = np.empty(len(a) + len(b), np.int64)
        numbers[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a_group]] = a + self.n_a * last_a
        numbers[np.arange(len(b)) + np.cumsum(in_a)[b_group]] = b + self.n_b * last_b + 2 * self.n_a
        ends = np.concatenate([[0], np.cumsum(self.written.size[numbers])])[np.concatenate([[0], np.cumsum(n_tokens)])]
        written = self.written.join(numbers).tobytes()
        return [hashlib.sha256(written[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def load_pair(byte_level_path: str, pieces_path: str) -> TokenizerPair:
    """Both tokenizers, read once per Python process."""
    return TokenizerPair(byte_level_path, pieces_path)


def aligned_texts(texts: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Aligns every row of ``texts`` (``digest``, ``copies``, ``text``); the result has the columns of ``ALIGNED``.

    ``a``, ``b`` and ``links`` list the distinct pairs of linked ids of a text and how often each is linked.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(byte_level_path, pieces_path)
        for batch in batches:
            part = np.cumsum([len(x.as_buffer()) for x in batch.column(2)]) // TEXT_AT_ONCE
            bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
            for start, end in zip(bounds, bounds[1:]):
                some = batch.slice(start, end - start)
                found = pair.align(some.column(2).to_pylist())
                offsets = pa.array(np.concatenate([[0], np.cumsum(found["pairs"])]), pa.int32())
                listed = lambda name, kind: pa.ListArray.from_arrays(offsets, pa.array(found[name], kind))
                yield pa.RecordBatch.from_pydict(
                    {"digest": some.column(0), "copies": some.column(1)}
                    | {c: pa.array(found[c], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")}
                    | {"groups_sha256": pa.array(found["groups_sha256"], pa.string())}
                    | {"a": listed("a", pa.int32()), "b": listed("b", pa.int32()), "links": listed("links", pa.int64())}
                )

    return texts.select("digest", "copies", "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Every linked pair of ids: ``a``, ``b``, the documents that hold it (``n``), and whether that is ``a``'s highest."""
    pairs = aligned.select("copies", F.explode(F.arrays_zip("a", "b")).alias("p")).select("copies", "p.*")
    counted = pairs.groupBy("a", "b").agg(F.sum("copies").alias("n"))
    # One row per id of the first vocabulary at most.
    highest = counted.groupBy("a").agg(F.max("n").alias("highest"))
    return counted.join(F.broadcast(highest), "a").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))


def common_pairs(counts: DataFrame, most: int = COMMON_PAIRS) -> DataFrame:
    """The pairs held by the most documents: all above one frequency, at most ``most``."""
    level = F.floor(8 * F.log2("n"))
    total, lowest = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        lowest = row["level"]
    return counts.where(level >= lowest) if lowest is not None else counts.limit(0)


def looked_up(aligned: DataFrame, common: DataFrame) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` over the links whose pair is in ``common``; ``others`` lists all others."""
    known = common.toPandas().sort_values(["a", "b"])
    # The first entry matches nothing, so the table is never empty.
    keys = np.concatenate([[-1], known["a"].to_numpy(np.int64) << 32 | known["b"].to_numpy(np.int64)])
    values = np.concatenate([[0], known["n"]]).astype(np.int64), np.concatenate([[0], known["best"]]).astype(np.int64)
    sent = aligned.sparkSession.sparkContext.broadcast((keys, *values))

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint, others: array<struct<a: int, b: int, links: bigint>>>")
    def look_up(a: pa.Array, b: pa.Array, links: pa.Array) -> pa.Array:
        keys, n, best = sent.value
        sizes = np.diff(a.offsets.to_numpy())
        row = np.repeat(np.arange(len(sizes)), sizes)
        a, b, links = (x.flatten() for x in (a, b, links))
        pair = a.to_numpy().astype(np.int64) << 32 | b.to_numpy()
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        found = keys[at] == pair
        total = lambda x: pa.array(np.bincount(row, x * found * links.to_numpy(), len(sizes)).astype(np.int64))
        left = pa.array(~found)
        others = pa.StructArray.from_arrays([x.filter(left) for x in (a, b, links)], ["a", "b", "links"])
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[~found], minlength=len(sizes)))]), pa.int32())
        return pa.StructArray.from_arrays([total(best[at]), total(n[at]), pa.ListArray.from_arrays(offsets, others)], ["n_best", "count_sum", "others"])

    return aligned.withColumn("found", look_up("a", "b", "links")).select(*aligned.columns, "found.*")


def align_tokenizers(
    docs: DataFrame, byte_level_path: str, pieces_path: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How well the tokens of two vocabularies correspond in every document, measured by the whole corpus.

    One row per row of ``docs``: its id, the number of tokens on both sides (``n_a``, ``n_b``), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is held by more documents than any other pair of the same first id,
    ties included), ``count_sum`` (the documents that hold the pair, summed over links) and ``groups_sha256``.
    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros and an empty digest. Repeated
    rows and rows that share an id are documents of their own.
    """
    shared_root(docs.sparkSession)
    digest = lambda c: F.unhex(F.sha2(c, 256)).alias("digest")
    texts = docs.where(F.col(text) != "").groupBy(F.col(text).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    aligned = aligned_texts(texts.select(digest("text"), "copies", "text"), byte_level_path, pieces_path).checkpoint()
    counts = pair_counts(aligned).checkpoint()

    measured = looked_up(aligned, common_pairs(counts)).drop("a", "b", "links", "copies")
    rare = measured.select("digest", F.inline("others")).join(counts, ["a", "b"])
    rare = rare.groupBy("digest").agg(F.sum(F.col("links") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_sum"))
    measured = measured.drop("others").join(rare, "digest", "left")
    # Copies of one text make this join uneven; adaptive execution splits such partitions.
    found = docs.select(F.col(doc_id).alias(doc_id), digest(text)).join(measured, "digest", "left")
    number = lambda value, name: F.coalesce(value, F.lit(0)).cast("long").alias(name)
    return found.select(
        doc_id,
        *[number(F.col(c), c) for c in ("n_a", "n_b", "n_groups", "n_links")],
        number(F.col("n_best") + F.coalesce("more_best", F.lit(0)), "n_best"),
        number(F.col("count_sum") + F.coalesce("more_sum", F.lit(0)), "count_sum"),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )
