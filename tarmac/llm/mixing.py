"""Mixing sources to target weights by weighted fair queueing.

Every source owns a queue of its documents in a shuffled, reproducible order. A document's virtual finish
time is the number of words its queue has served up to and including it, divided by the source's target.
Serving all queues by finish time gives each source its share at every moment, so the sorted stream can be
cut at the total budget. A source whose target exceeds its own size is served again, up to a fixed number
of rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ordering import running_totals
from tarmac.llm.rows import packed, unpacked
from tarmac.session import shared_root

WORD = r"[^\x20\x09-\x0D]+"
#: A table of sources up to this many bytes is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_BYTES = 8 << 20


def word_count(text: Column) -> Column:
    """The number of words divided by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], most_rounds: int) -> DataFrame:
    """Per source its number, size and target, from the columns ``source`` and ``size``.

    Weights go round the sources in code-point order, null last. The targets share the total size by weight,
    but none exceeds ``most_rounds`` times its source; what is cut off is shared by weight among the others.
    With ``level`` as the target of weight 1, a target is min(limit, weight * level). If the sources are put
    in the order of limit / weight, the level is the greatest of the shares per weight that would be left
    after filling the first 0, 1, 2, ... of them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = running_totals(sources, [F.col("source").asc_nulls_last()], position="source_no")
    sources = sources.select(
        "*",
        F.element_at(F.lit(list(weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int")).cast("long").alias("weight"),
        (F.col("source_size") * most_rounds).alias("limit"),
    )
    filled = running_totals(
        sources, [F.col("limit") / F.col("weight"), F.col("source_no")], sums=["weight", "limit"], position=None
    )
    totals = sources.agg(F.sum("source_size").alias("all_size"), F.sum("weight").alias("all_weight"))
    level = filled.crossJoin(F.broadcast(totals)).agg(
        F.max(
            (F.col("all_size") - (F.col("cum_limit") - F.col("limit")))
            / (F.col("all_weight") - (F.col("cum_weight") - F.col("weight")))
        ).alias("level"),
        F.max("all_size").alias("budget"),
    )
    return sources.crossJoin(F.broadcast(level)).select(
        "source", "source_no", "source_size", "budget",
        F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target"),
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most_rounds: int = 3, seed: int = 42
) -> DataFrame:
    """How often each document of ``docs`` (``doc_id``, ``source``, ``text``) enters the mix.

    One row per input row: ``doc_id, size, source_size, target, copies, taken``, where ``taken`` is
    ``copies * size``. A null source is a source of its own; null and empty texts have size 0. Rows are told
    apart even if they repeat a ``doc_id`` or are equal. An empty table gives an empty result. Other columns
    are ignored. The same rows give the same mix, however they are partitioned.
    """
    shared_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sized, weights, most_rounds).checkpoint()
    width = targets.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0
    small = F.broadcast(targets) if width <= BROADCAST_BYTES else targets
    known = sized.withColumnRenamed("source", "_source").join(small, F.col("_source").eqNullSafe(F.col("source")))

    shuffled = [F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("size")]
    queued = running_totals(
        known.select("doc_id", "size", "source_no", "source_size", "target", "budget"),
        shuffled, sums=["size"], group_by=["source_no"], position="place",
    )
    rounds = queued.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_rounds - 1))))
    finish = (F.col("round") * F.col("source_size") + F.col("cum_size")) / F.nullif(F.col("target"), F.lit(0.0))
    served = running_totals(
        rounds.withColumn("finish", finish).withColumnRenamed("cum_size", "queued_size"),
        [F.col("finish"), F.col("source_no"), F.col("round"), F.col("place")], sums=["size"], position=None,
    )
    taken = (F.col("finish").isNotNull() & (F.col("cum_size") <= F.col("budget"))).cast("int")
    return (
        served.groupBy("source_no", "place")
        .agg(*[F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")], F.sum(taken).alias("copies"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each repeated as often as ``mix_sources`` takes it; columns as they are, whatever their names.

    Rows that share a ``doc_id`` are all repeated as often as the one that is taken most. Rows without words are
    taken with their neighbours. An empty table stays empty.
    """
    copies = mix_sources(docs, **options).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").cast("int").alias("copies"))
    taken = packed(docs).join(copies.where("copies > 0"), F.col("row.doc_id").eqNullSafe(F.col("id")))
    return unpacked(taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)
