"""Token counts of whole texts without encoding them.

A tokenizer with a split pattern never merges across pre-tokens, so the tokens of a text are the sum over its
pre-tokens. Each distinct pre-token of the corpus is counted once, by the tokenizer itself. Those counts are
joined to the pre-token frequencies of every document and summed.

A few pre-tokens make up most of any text. The counts of the most frequent ones, at most ``COMMON`` of at most
``SHORT`` characters, travel to every task and are summed there; only the frequencies of the others are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.bpe import LOOSE_BLANK, PRE_TOKEN
from tarmac.session import shared_root

COMMON = 100_000
SHORT = 32


@lru_cache(maxsize=2)
def library_tokenizer(path: str) -> Tokenizer:
    """The tokenizer at ``path`` without truncation and padding, read once per Python process."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PreTokens:
    """Splits texts as a byte-level tokenizer does; strings of its added tokens are pieces of their own."""

    def __init__(self, tokenizer: Tokenizer):
        self.added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.pattern = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    def split(self, text: str) -> list[str]:
        """The pre-tokens of ``text`` in order."""
        if any(x in text for x in self.added):
            parts = self.pattern.split(text)
            return list(chain.from_iterable([part] if part in self.added else PRE_TOKEN.findall(part) for part in parts))
        return PRE_TOKEN.findall(text)

    def count(self, texts: Iterable[str]) -> Counter:
        """How often each pre-token occurs in ``texts``. Words between single blanks are split once each."""
        pieces, words = Counter(), Counter()
        for text in texts:
            if LOOSE_BLANK.search(text) or any(x in text for x in self.added):
                pieces.update(self.split(text))
            else:
                first, *rest = text.split(" ")
                pieces.update(PRE_TOKEN.findall(first))
                words.update(rest)
        for word, n in words.items():
            for piece in PRE_TOKEN.findall(" " + word):
                pieces[piece] += n
        return pieces


@lru_cache(maxsize=2)
def pre_tokens(path: str) -> PreTokens:
    return PreTokens(library_tokenizer(path))


def piece_counts(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Every distinct pre-token of the corpus: ``piece``, how often it occurs (``n``), its ``n_tokens``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = pre_tokens(tokenizer_path)
        for batch in batches:
            seen = split.count(x.as_py() or "" for x in batch.column(0))
            yield pa.RecordBatch.from_pydict({"piece": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

    @F.arrow_udf("int")
    def tokens(batch: pa.Array) -> pa.Array:
        found = library_tokenizer(tokenizer_path).encode_batch_fast(batch.to_pylist(), add_special_tokens=False)
        return pa.array([len(x) for x in found], pa.int32())

    distinct = docs.select(text).mapInArrow(pieces, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return distinct.withColumn("n_tokens", tokens("piece"))


def frequent_pieces(counted: DataFrame) -> DataFrame:
    """The most frequent of the pieces of at most ``SHORT`` characters: all above one frequency, at most ``COMMON``.

    The frequency is found from the number of pieces in each eighth of a power of two, a few hundred rows at most.
    """
    level = F.floor(8 * F.log2("n"))
    short = counted.where(F.length("piece") <= SHORT)
    total, lowest = 0, None
    for row in short.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > COMMON:
            break
        lowest = row["level"]
    return short.where(level >= lowest) if lowest is not None else short.limit(0)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """One row per row of ``docs`` with the columns in ``keep`` and ``n_tokens``, the tokens of its whole text.

    Null and empty texts have 0 tokens. Repeated rows are counted separately. An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    shared_root(spark)
    counted = piece_counts(docs, tokenizer_path, text).checkpoint()
    common = spark.sparkContext.broadcast({row.piece: row.n_tokens for row in frequent_pieces(counted).collect()})

    @F.arrow_udf("struct<known: bigint, others: array<struct<piece: string, n: int>>>")
    def frequencies(texts: pa.Array) -> pa.Array:
        split, tokens = pre_tokens(tokenizer_path), common.value
        known, others = [], []
        for x in texts:
            pieces = split.split(x.as_py() or "")
            found = list(map(tokens.get, pieces))
            known.append(sum(filter(None, found)))
            rare = Counter(p for p, n in zip(pieces, found) if n is None) if None in found else {}
            others.append([{"piece": p, "n": n} for p, n in rare.items()])
        kind = pa.list_(pa.struct([("piece", pa.string()), ("n", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(known, pa.int64()), pa.array(others, kind)], ["known", "others"])

    kept = [F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)]
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), *kept, frequencies(text).alias("_f"))
    # The sum over common pre-tokens travels as a piece of its own that needs no partner, dealt out by row.
    own = F.struct(F.concat(F.lit("\0"), F.col("_row").cast("string")).alias("piece"), F.lit(None).cast("int").alias("n"))
    # Only that piece carries the kept columns.
    pieces = rows.select("*", F.inline(F.array_append("_f.others", own)))
    once = {f"_keep{i}": F.col(f"_keep{i}") for i in range(len(keep))} | {"_known": F.col("_f.known")}
    pieces = pieces.select("_row", "piece", "n", *[F.when(F.col("n").isNull(), x).alias(c) for c, x in once.items()])
    joined = pieces.join(counted.select("piece", "n_tokens"), "piece", "left")
    total = F.sum(F.coalesce("_known", F.col("n") * F.col("n_tokens")))
    return (
        joined.groupBy("_row")
        .agg(*[F.first(f"_keep{i}", ignorenulls=True).alias(c) for i, c in enumerate(keep)], total.alias("n_tokens"))
        .drop("_row")
    )
