"""Removal of lines that many documents share, such as licence notes, menus and footers.

Lines are compared by a key: white space at both ends removed, A-Z in lower case. Only a digest of each key is
shuffled. A digest's documents are counted in two steps, so a line that stands in a third of all documents is no
hot group. The positions of dropped lines go back to their document, and the text is put together again from the
stretches between them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def split_lines(text: Column) -> Column:
    """The lines of a text between line feeds; null or empty gives one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def between(items: Column, dropped: Column) -> Column:
    """``items`` without those at the 0-based sorted positions ``dropped``, as the stretches between them."""
    bounds = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(items)))
    stretch = lambda i: F.slice(items, F.get(bounds, i) + 2, F.get(bounds, i + 1) - F.get(bounds, i) - 1)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), stretch))


def without_shared_lines(
    docs: DataFrame, least_chars: int = 10, most_documents: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Adds ``n_lines``, ``n_dropped`` and ``kept_text`` to every row, replacing columns of these names.

    Lines whose key has at least ``least_chars`` characters and stands in more than ``most_documents`` documents
    are dropped, except in the document with the smallest id that holds them. There they all stay, also if the
    line is repeated. Rows that share an id are one document. A null id is a document of its own, after all
    others. A null text counts as empty. An empty table stays empty.
    """
    added = ("n_lines", "n_dropped", "kept_text")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))

    keyed = rows.select("id", "body", F.posexplode(split_lines(F.col("text"))).alias("at", "line"))
    keyed = keyed.select("id", "body", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= least_chars)
    keyed = keyed.select("id", "body", "at", F.unhex(F.md5("key")).alias("digest"))
    n_documents = F.count_distinct("id") + F.max(F.col("id").isNull().cast("int"))
    shared = keyed.groupBy("digest").agg(F.min("id").alias("first"), n_documents.alias("n")).where(F.col("n") > most_documents)
    # A line of very many documents makes this join uneven; adaptive execution splits such partitions.
    extra = keyed.join(shared.select("digest", "first"), "digest").where(~F.col("id").eqNullSafe(F.col("first")))
    dropped = extra.groupBy(F.col("id").alias("of"), F.col("body").alias("of_body")).agg(F.sort_array(F.collect_set("at")).alias("dropped"))

    found = rows.join(dropped, F.col("id").eqNullSafe(F.col("of")) & (F.col("body") == F.col("of_body")), "left")
    found = found.select("row", "text", "dropped", split_lines(F.col("text")).alias("lines"))
    kept = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(between(F.col("lines"), F.col("dropped")), "\n")
    )
    found = found.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        kept.alias("kept_text"),
    )
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in added]
    return found.select(*own, "n_lines", "n_dropped", "kept_text")
