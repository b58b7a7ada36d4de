"""Personal data in whole texts: fixed formats first, then identifiers in the contexts where those occur.

E-mail addresses, IP addresses, card and phone numbers in standard formats are found by their form. They are the
seeds of a bootstrap. The two words before an identifier are a lexical pattern, and so is the last of them alone, as
labels like "Phone:" follow ever new words. Spark scores the graph of patterns and identifiers in rounds: a pattern earns confidence in a kind from the identifiers of that kind that it precedes
anywhere in the corpus, and passes it on to the others it precedes. Numbers and handles in no standard format that
follow a confident pattern are reported too, as the pattern's kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.rows import packed, unpacked
from tarmac.session import shared_root

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Groups of digits with up to two signs between them, and words around an @.
NUMBER = re.compile(r"(?<![0-9A-Za-z])[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])")
CONTEXT_WORDS, CONTEXT_CHARS = 2, 60
#: A pattern needs so many identifiers of one kind, so much confidence, and counts one of unknown kind as this
#: share of a counterexample.
SUPPORT, CONFIDENCE, DOUBT = 3, 0.8, 0.25
ROUNDS = 3

SPANS = "array<struct<kind: string, start: int, end: int>>"
MENTIONS = "array<struct<kind: string, start: int, end: int, context: string, value: string>>"


def luhn(digits: str) -> bool:
    """Whether a number has a valid check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that a long run of letters is read only once."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        else:
            done = max(done, start)
        at = text.find("@", max(at + 1, found.end() if found else 0))


def standard_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all identifiers in a standard format, by kind, then start.

    Per kind, matches are taken from left to right and don't overlap; one that fails its check is dropped whole.
    """
    found = [("email", s, e) for s, e in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def mentions(text: str) -> list[dict]:
    """Standard identifiers with their kind and other numbers and handles without, each with its context."""
    known = standard_spans(text)
    others = [m.span() for m in NUMBER.finditer(text)]
    at = text.find("@")
    while at >= 0:
        start = max(text.rfind(" ", 0, at), text.rfind("\n", 0, at)) + 1
        end = min((i for i in (text.find(" ", at), text.find("\n", at)) if i >= 0), default=len(text))
        if start < at < end - 1 and end - start <= 100:
            others.append((start, end))
        at = text.find("@", end)
    covered = sorted((s, e) for _, s, e in known)
    free = [(None, s, e) for s, e in others if not any(a < e and s < b for a, b in covered)]
    found = []
    for kind, start, end in [*known, *free]:
        before = text[max(0, start - CONTEXT_CHARS) : start].lower().split()[-CONTEXT_WORDS:]
        found.append({"kind": kind, "start": start, "end": end, "context": re.sub("[0-9]", "0", " ".join(before)), "value": text[start:end].lower()})
    return found


def mentions_of(text: Column) -> Column:
    """``mentions`` of a text column."""

    @F.arrow_udf(MENTIONS)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("context", pa.string()), ("value", pa.string())])
        return pa.array((mentions(x.as_py() or "") for x in texts), pa.list_(kind))

    return scan(text)


def with_patterns(seen: DataFrame) -> DataFrame:
    """Each mention once with its whole ``context`` and once with the last word of it; without one, not at all."""
    both = F.array_distinct(F.array("context", F.substring_index("context", " ", -1)))
    return seen.where("context <> ''").withColumn("context", F.explode(both))


def confident_patterns(seen: DataFrame) -> DataFrame:
    """Patterns that announce one kind of identifier: ``context`` and ``kind``, from the mentions ``seen``."""
    pairs = with_patterns(seen).groupBy("context", "value").agg(F.min("kind").alias("known")).checkpoint()
    trusted = pairs.where("known is not null").select("value", F.col("known").alias("kind"), F.lit(1.0).alias("trust")).distinct()
    seeds = trusted
    for _ in range(ROUNDS):
        weights = [F.sum(F.when(F.col("kind") == k, F.col("trust")).otherwise(0.0)).alias(k) for k in KINDS]
        scored = pairs.join(trusted, "value", "left").groupBy("context").agg(F.count(F.lit(1)).alias("n"), *weights)
        best = F.greatest(*[F.struct(F.col(k).alias("weight"), F.lit(k).alias("kind")) for k in KINDS])
        every = sum(F.col(k) for k in KINDS)
        patterns = (
            scored.select("context", best.alias("best"), (every + DOUBT * (F.col("n") - every)).alias("against"))
            .select("context", "best.kind", F.col("best.weight").alias("weight"), (F.col("best.weight") / F.col("against")).alias("trust"))
            .where((F.col("weight") >= SUPPORT) & (F.col("trust") >= CONFIDENCE)).checkpoint()
        )
        passed_on = pairs.where("known is null").join(patterns, "context").groupBy("value").agg(F.max(F.struct("trust", "kind")).alias("b"))
        trusted = seeds.union(passed_on.join(seeds, "value", "left_anti").select("value", "b.kind", "b.trust"))
    return patterns.select("context", "kind")


def find_personal_data(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Per row of ``docs`` the columns in ``keep``, its ``standard`` spans and all its ``spans``.

    A span has a kind, a start and an end in characters; spans are ordered by kind, as in ``KINDS``, then start.
    Null and empty texts have none. Repeated rows are reported separately. An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    kept = [F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)]
    scanned = docs.select(F.monotonically_increasing_id().alias("_row"), *kept, mentions_of(F.col(text)).alias("_m")).checkpoint()
    seen = scanned.select("_row", F.inline("_m"))
    unknown = seen.where("kind is null").drop("kind")
    # Where both patterns of a mention are confident, the longer one names the kind.
    announced = with_patterns(unknown).join(confident_patterns(seen), "context").groupBy("_row", "start", "end").agg(F.max_by("kind", F.length("context")).alias("kind"))
    added = announced.groupBy("_row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("_added"))
    standard = F.transform(F.filter("_m", lambda m: m.kind.isNotNull()), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    place = F.lit(list(KINDS))
    all_spans = F.concat("standard", F.coalesce("_added", F.expr(f"cast(array() as {SPANS})")))
    ordered = F.array_sort(F.transform(all_spans, lambda s: F.struct(F.array_position(place, s["kind"]).alias("p"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return (
        scanned.join(added, "_row", "left").withColumn("standard", standard)
        .select(*[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)], "standard",
                F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
    )


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, as in ``[EMAIL]``; overlapping spans are replaced as one."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        done = []
        for x, spans_of in zip(texts, found, strict=True):
            whole, parts, at = x.as_py(), [], 0
            for s in sorted(spans_of.as_py() or [], key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= at:
                    parts += [whole[at : s["start"]], f"[{s['kind'].upper()}]"]
                at = max(at, s["end"])
            done.append(whole if not parts else "".join(parts) + whole[at:])
        return pa.array(done, pa.string())

    return mask(text, spans)


def masked_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with personal data in ``text`` masked and ``n_chars``, if there is one, adjusted.

    Null texts stay null. Other columns stay as they are, whatever their names. Repeated rows are masked alike; an
    empty table stays empty.
    """
    keyed = packed(docs).withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    found = find_personal_data(keyed.select("key", "row.text"), keep=["key"]).where(F.size("spans") > 0)
    found = found.groupBy("key").agg(F.first("spans").alias("spans"))
    done = keyed.join(found, "key", "left")
    done = done.select("row", F.when(F.col("spans").isNotNull(), masked(F.col("row.text"), F.col("spans"))).alias("masked"))
    kept = {"text": F.coalesce("masked", "row.text")}
    if "n_chars" in docs.columns:
        kept["n_chars"] = F.coalesce(F.length("masked"), "row.n_chars")
    return unpacked(done, docs, **kept)
