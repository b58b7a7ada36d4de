"""Document fingerprints from the content words that follow common words.

Common words are spread evenly through running text and seldom occur in lists, menus and other boilerplate. Each
one that a content word follows is an anchor, and so is the start of the text. An anchor with the chain of the next
``CHAIN`` content words, common words between them skipped, is a signature. The distinct signatures of a text form
its fingerprint, which survives edits elsewhere in the text. Two fingerprints are as alike as their sets overlap
(Jaccard).

``similar_documents`` groups alike documents without comparing all of them. Two sets can only reach a likeness of t if
their sizes differ by a factor of 1/t at most, and if they share one of their rarest signatures: so many of each that
the rest would be too few. Sets are dealt by length class and rare signature, and only sets that meet are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.session import shared_root

#: Anchors: frequent articles, prepositions and conjunctions in English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that was for it on are with as at by "
    "der die das und ist den von zu mit des auf für ein eine nicht "
    "le la les et est dans que qui pour une sur pas de du "
    "el los las y en que por con una del se no"
)
CHAIN = 2
WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]"
#: Ties a common word to the word after it.
TIE = "\x01"
#: How many sets all others are compared with first, where sets meet.
CENTRES = 5


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The sorted distinct signatures of a text as ``array<bigint>``; null counts as an empty text.

    Every text with words has one signature at least, that of its start; a text without words has the hash of the
    whole text. A chain that reaches the end of the text is cut short there.
    """
    common = "|".join(sorted(set(COMMON_WORDS.split())))
    whole = F.coalesce(text, F.lit(""))
    words = F.btrim(F.lower(whole), F.lit(WHITE_SPACE))
    tied = F.regexp_replace(words, rf"(?<![^\x20\x09-\x0D])({common}){SPACE}+", f"$1{TIE}")
    content = lambda word: F.substring_index(word, TIE, -1)

    def of_words(word: Column) -> Column:
        """One signature for the first word and for every word that is tied to a common one."""
        anchored = lambda i: (i == 0) | F.contains(F.get(word, i), F.lit(TIE))
        follow = lambda i: [F.coalesce(content(F.get(word, i + k)), F.lit("")) for k in range(1, chain)]
        return F.transform(
            F.filter(F.sequence(F.lit(0), F.size(word) - 1), anchored),
            lambda i: F.xxhash64(F.substring_index(F.get(word, i), TIE, -2), *follow(i)),
        )

    # Bound to a name by a list of one, so that the text is split once.
    split = F.transform(F.array(F.split(tied, f"{SPACE}+")), of_words)
    return F.when(words != "", F.array_sort(F.array_distinct(F.get(split, F.lit(0))))).otherwise(F.array(F.xxhash64(whole)))


def as_text(signature_set: Column) -> Column:
    """A fingerprint as text: 16 hex digits per signature."""
    return F.array_join(F.transform(signature_set, lambda s: F.lpad(F.hex(s), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard likeness of two signature sets, from 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def n_rare(size: Column, least: float) -> Column:
    """How many of a set's rarest signatures must hold one of every set that is alike.

    The small margin keeps rounding from cutting off a pair whose likeness is exactly the least one."""
    return size - F.ceil(size * least - 1e-9) + 1


def parity(signature_set: Column) -> Column:
    """Four words whose bits tell whether an odd number of signatures fell on them.

    Two sets differ in at least as many signatures as their words differ in bits."""
    no_bit, first_bit = F.lit(0).cast("long"), F.lit(1).cast("long")
    bit = lambda s: F.call_function("shiftleft", first_bit, s.bitwiseAND(63).cast("int"))
    flipped = lambda w: lambda bits, s: bits.bitwiseXOR(F.when(F.shiftright(s, 6).bitwiseAND(3) == w, bit(s)).otherwise(no_bit))
    return F.array(*[F.aggregate(signature_set, no_bit, flipped(w)) for w in range(4)])


def rare_signatures(sets: DataFrame, least: float) -> DataFrame:
    """Where the sets meet: one row per set, ``sig`` and length class ``band``.

    ``sets`` have a distinct ``key``, a ``set`` and its ``parity``. Any two sets with a likeness of ``least`` or more share a row's
    ``sig`` and ``band``. Signatures are ordered by the number of sets that hold them; one that no other set holds
    takes a place in that order but has no row. Each row has the set's ``key``, ``size``, all its ``rare`` signatures,
    its ``parity`` and how ``central`` it is: the mean number of other sets that hold its signatures.
    """
    each = sets.select("key", F.size("set").alias("size"), F.explode("set").alias("sig"))
    shared = each.groupBy("sig").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    of_set = Window.partitionBy("key")
    place = F.row_number().over(of_set.orderBy("holders", "sig")) + F.col("size") - F.count(F.lit(1)).over(of_set)
    central = F.sum("holders").over(of_set) / F.col("size")
    ordered = each.join(shared, "sig").withColumns({"place": place, "central": central})
    rare = ordered.where(F.col("place") <= n_rare(F.col("size"), least)).groupBy("key", "size", "central").agg(F.collect_list("sig").alias("rare"))
    # One row per set is saved, and repeated for its places on reading.
    rare = rare.join(sets.select("key", "parity"), "key").checkpoint()
    band = length_class(F.col("size"), least)
    return rare.select("*", F.explode("rare").alias("sig")).select("*", F.explode(F.array(band, band + 1)).alias("band"))


def length_class(size: Column, least: float) -> Column:
    """Sets that are alike are in the same length class or in neighbouring ones."""
    return F.floor(F.log(size) / (math.log(1 / least) + 1e-9))


def may_be_alike(a: str, b: str, least: float) -> Column:
    """Whether two sets that meet can reach the likeness ``least``, judged without fetching them.

    Common signatures are rare in both sets, or come after the rare ones of one of them. What the sets don't have in
    common shows in their parities."""
    a_size, b_size = F.col(f"{a}_size"), F.col(f"{b}_size")
    common = F.size(F.array_intersect(f"{a}_rare", f"{b}_rare"))
    rest = F.greatest(a_size - n_rare(a_size, least), b_size - n_rare(b_size, least))
    differing = sum(F.bit_count(F.get(f"{a}_parity", F.lit(w)).bitwiseXOR(F.get(f"{b}_parity", F.lit(w)))) for w in range(4))
    return (
        (F.least(a_size, b_size) >= F.greatest(a_size, b_size) * least - 1e-9)
        & (differing <= (a_size + b_size) * ((1 - least) / (1 + least)) + 1e-9)
        & (common + rest >= (a_size + b_size) * (least / (1 + least)) - 1e-9)
    )


def meet_first(a: str, b: str, least: float) -> Column:
    """True at one of the places where two sets meet only."""
    longer = F.greatest(f"{a}_size", f"{b}_size")
    return (F.col("band") == length_class(longer, least)) & (F.col("sig") == F.array_min(F.array_intersect(f"{a}_rare", f"{b}_rare")))


def links_among(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs of keys ``a_key`` and ``b_key`` whose sets have a likeness of ``least`` or more, as ``a`` and ``b``."""
    side = lambda name: sets.select(F.col("key").alias(name), F.col("set").alias(f"{name}_set"))
    pairs = pairs.select(F.least("a_key", "b_key").alias("a"), F.greatest("a_key", "b_key").alias("b"))
    compared = pairs.where("a <> b").distinct().join(side("a"), "a").join(side("b"), "b")
    return compared.where(likeness(F.col("a_set"), F.col("b_set")) >= least).select("a", "b")


def similar_documents(docs: DataFrame, least: float = 0.8, text: str = "text") -> DataFrame:
    """Per row of ``docs`` its ``doc_id`` and ``class_id``, the smallest ``doc_id`` that it is linked to.

    Documents with a likeness of ``least`` (over 0, below 1) or more are linked, directly or over others. Copies are
    compared once. Where sets meet, all are compared with the ``CENTRES`` most central ones first, which links most of
    a group of near copies. After that, only the sets outside the largest group there are compared with the rest.

    Rows without a ``doc_id`` are left out. Repeated rows are repeated. Texts without words are all alike, null
    included. An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    signed = docs.where(F.col("doc_id").isNotNull()).select("doc_id", signatures(F.col(text)).alias("set"))
    signed = signed.withColumns({"key": F.unhex(F.md5(as_text(F.col("set")))), "parity": parity(F.col("set"))}).checkpoint()
    sets = signed.groupBy("key").agg(F.first("set").alias("set"), F.first("parity").alias("parity"))
    met = rare_signatures(sets, least)
    side = lambda rows, n: rows.select("sig", "band", *[F.col(c).alias(f"{n}_{c}") for c in rows.columns if c not in ("sig", "band")])

    place = F.row_number().over(Window.partitionBy("sig", "band").orderBy(F.desc("central"), "key"))
    centres = met.withColumn("place", place).where(F.col("place") <= CENTRES)
    early = side(met, "a").join(side(centres, "b"), ["sig", "band"]).where((F.col("a_key") != F.col("b_key")) & may_be_alike("a", "b", least))
    links = links_among(early, sets, least).checkpoint()

    roots = connected_components(links).withColumnRenamed("node", "key")
    rooted = met.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    groups = rooted.groupBy("sig", "band", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("sig", "band")
    largest = groups.agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"))
    # Where no more than the centres and one other set meet, all pairs have been compared.
    apart = rooted.join(largest.where((F.col("groups") > 1) & (F.col("n") > CENTRES + 1)), ["sig", "band"])
    late = side(apart.where("root <> largest"), "a").join(side(apart, "b"), ["sig", "band"])
    late = late.where((F.col("a_root") != F.col("b_root")) & may_be_alike("a", "b", least) & meet_first("a", "b", least))
    links = links.unionByName(links_among(late, sets, least))

    classes = connected_components(links).withColumnRenamed("node", "key")
    members = signed.select("doc_id", "key").join(classes, "key", "left").select("doc_id", F.coalesce("root", "key").alias("root"))
    named = members.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return members.join(named, "root").select("doc_id", "class_id")
