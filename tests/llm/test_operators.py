"""Corpus operators against brute-force versions and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import bpe, chat, fingerprints, language, mixing, personal_data, quality, repeats, simhash, token_counts
from tarmac.llm.components import connected_components
from tarmac.llm.run_length_index import RunLengthIndex

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PROSE = "the quick brown fox and a lazy dog walk to the river while it rains on them "
TEXTS = [None, "", " \n\t", "!!! ...", "héllo wörld 😀 <|endoftext|> 's  x", PROSE * 3, PROSE * 3, PROSE * 3000, "a" * 50_000, "der " * 5_000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, size string, _row string, row string, _key string, copies string"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, nulls in other columns, and extra columns named like inner ones."""
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "web", 1, *"uvwxyz") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


OPERATORS = {
    "encode": lambda d: bpe.decode_documents(bpe.encode_documents(d, VOCABULARY), VOCABULARY),
    "count": lambda d: token_counts.count_tokens(d, VOCABULARY),
    "language": lambda d: d.select(language.predicted_language(F.col("text"), language.fit_language_network(d))),
    "simhash": simhash.near_duplicates,
    "personal": personal_data.find_personal_data,
    "repeats": repeats.without_repeats,
    "mix": mixing.mix_sources,
    "fingerprint": lambda d: d.select(fingerprints.signatures(F.col("text"))),
    "chat": lambda d: chat.format_conversations(d, "text"),
    "quality": quality.text_statistics,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_each_give_a_row_and_an_empty_table_none(odd, name):
    if name != "repeats":
        assert len(OPERATORS[name](odd).collect()) == len(TEXTS) + 1
    else:
        assert len(OPERATORS[name](odd.distinct()).collect()) == len(TEXTS)
    assert OPERATORS[name](odd.limit(0)).collect() == []


STAGES = [
    lambda d: language.identified_documents(d, language.fit_language_network(d)),
    mixing.mixed_documents, personal_data.masked_documents, simhash.without_near_duplicates,
]


@pytest.mark.parametrize("stage", STAGES)
def test_filters_return_the_columns_they_were_given(odd, stage):
    done = stage(odd)
    assert done.columns == odd.columns and done.count() > 0
    assert all(tuple(r)[-6:] == tuple("uvwxyz") for r in done.collect())
    assert stage(odd.limit(0)).count() == 0


def _noise(seed: int, parts: list[str], n: int, most: int = 30) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choice(parts) for _ in range(chosen.randint(0, most))) for _ in range(n)]


def test_encoding_equals_the_tokenizers_library():
    ours, decoder, library = bpe.load_tokenizer(VOCABULARY), bpe.load_decoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    parts = ["a", "b", " ", "  ", "\n", "\t", "'s", "'ll", "é", "€", "😀", "<|endoftext|>", "0", "12", "_", "　", "\x1c", "\x85", "the", " ing", "aaaa"]
    for text in _noise(1, parts, 3000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids
        assert decoder.decode(np.array(ids, np.int32)) == text


def test_each_different_piece_of_a_block_is_encoded_once(monkeypatch):
    ours, library, seen = bpe.BytePairTokenizer(VOCABULARY), Tokenizer.from_file(VOCABULARY), []
    encode_pieces = ours.encode_pieces
    monkeypatch.setattr(bpe, "IN_STEP", 50)
    monkeypatch.setattr(ours, "encode_pieces", lambda pieces: seen.extend(pieces.to_pylist()) or encode_pieces(pieces))
    parts = ["a", " ", " ", "  ", "\n", "'s", "é", "😀", "<|endoftext|>", "12", "the", " ing", "ther", "ation", "=" * 70, "ab" * 40]
    texts = ["", " ", "a ", *_noise(2, parts, 2000)]
    assert ours.encode_block(texts).to_pylist() == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert len(seen) == len(set(seen)) > bpe.IN_STEP
    assert ours.encode_block([]).to_pylist() == []


def test_token_counts_equal_encoding_with_few_common_pieces(odd, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON", 3)
    library = Tokenizer.from_file(VOCABULARY)
    found = token_counts.count_tokens(odd.distinct(), VOCABULARY).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_language_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    network = language.fit_language_network(docs.where("doc_id % 5 <> 0"))
    held = docs.where("doc_id % 5 = 0 and length(text) > 100").select("lang", language.predicted_language(F.col("text"), network).alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred for r in held) > 0.97 * len(held)
    assert network.predict("12 !?") == ("und", 0.0)


def test_unlabelled_texts_are_kept_and_labelled_where_possible(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, "en"), (4, "mots", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    keep = lambda some: {r.doc_id: r.lang for r in language.identified_documents(some, language.fit_language_network(some)).collect()}
    assert keep(docs.withColumn("lang", F.lit(None).cast("string"))) == {1: None, 4: None}
    assert keep(docs) == {1: "fr", 4: "fr"}


def test_the_language_of_labelled_texts_is_identified_too(spark):
    # Made-up texts; the last one has the wrong label.
    rows = [(i, f"the house and the {i} trees of the town", "en") for i in range(60)] + [(100 + i, f"das Haus und die {i} Zweige der Stadt", "de") for i in range(60)]
    network = language.fit_language_network(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([*rows[:2], (999, rows[70][1], "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in language.identified_documents(docs, network).collect()} == {0: "en", 1: "en", 999: "de"}


def test_one_row_of_each_group_of_copies_stays(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(5, text), (5, text), (5, text.upper()), (None, text), (None, "lonely words here"), (None, "lonely words here"), (9, "other text")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:5].upper()) for r in kept) == [(0, "LONEL"), (5, "WORD0"), (9, "OTHER")]


def test_texts_without_an_id_can_repeat_each_other(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(None, f"own {passage}"), (None, f"two {passage}"), (7, f"three {passage}")], "doc_id long, text string")
    kept = sorted(len(r.kept) for r in repeats.without_repeats(docs).collect())
    assert kept[0] <= kept[1] < 10 and kept[2] == len(f"three {passage}")


def test_copies_take_one_place_in_the_language_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "PER_LANGUAGE", 20)
    monkeypatch.setattr(language, "train", lambda texts, languages: texts)
    rows = [(f"text {i} of many", "en") for i in range(30)] * 40
    sample = language.fit_language_network(spark.createDataFrame(rows, "text string, lang string"))
    assert len(sample) == len(set(sample)) == 20


def test_all_fingerprints_within_four_bits_are_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 50)
    chosen = random.Random(3)
    centres = [chosen.getrandbits(64) for _ in range(30)]
    values = set()
    for _ in range(900):
        value = centres[int(chosen.random() ** 3 * 30)]
        for _ in range(chosen.randint(0, 6)):
            value ^= 1 << chosen.randrange(64)
        values.add(value)
    held = np.sort(np.array(list(values), np.uint64).view(np.int64))
    apart = np.bitwise_count(held.view(np.uint64)[:, None] ^ held.view(np.uint64))
    root = simhash._forest(len(held), *np.nonzero(apart <= 4))
    links = simhash.similar_links(spark.createDataFrame([(int(v),) for v in held], "fp long"), 4)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert [found.get(int(v), int(v)) for v in held] == held[root].tolist()


def test_standard_identifiers_equal_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda s: re.sub("[^0-9]", "", s)
    valid = {"email": lambda s: True, "ip": lambda s: all(int(x) <= 255 for x in s.split(".")), "phone": lambda s: 9 <= len(digits(s)) <= 15,
             "card": lambda s: 13 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s))}
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")
    parts = ["@", ".", "a", "b1", "1", "255", "256", "+", "-", " ", "(", "4111 1111 1111 1111", "\n", "x@y.z", "+1 (555) 123-4567", "1.2.3.4", "é"]
    for text in _noise(2, parts, 5000, 14):
        assert personal_data.standard_spans(text) == [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid[k](m[0])]


def test_contexts_of_known_numbers_reveal_unknown_ones(spark):
    rows = [(i, f"please call me at +1 555 123 {i} today") for i in range(1000, 1010)]
    rows += [(1, "please call me at 555 123 9999 now"), (2, "order of 555 123 9999 parts")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    masked = {r.doc_id: r.text for r in personal_data.masked_documents(docs).collect()}
    assert masked[1] == "please call me at [PHONE] now" and masked[2] == rows[-1][1] and masked[1000] == "please call me at [PHONE] today"


def test_a_label_after_differing_names_reveals_unknown_numbers(spark):
    names = ["Smith", "Jones", "Miller", "Brown", "Clark", "Lewis"]
    rows = [(i, f"{name} Phone: +1 555 123 100{i}") for i, name in enumerate(names)] + [(9, "Walker Phone: 555 123 9999\nYoung Parts: 555 123 8888")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 9").first()
    assert found.standard == [] and [tuple(s) for s in found.spans] == [("phone", 14, 26)]


def test_matching_statistics_equal_sorted_suffixes():
    for seed in range(100):
        strings = [s.encode() for s in _noise(seed, ["a", "b", "\0", "é", "abab", "aaaaaaaaa"], 8, 20) if s]
        ends = np.cumsum([len(s) for s in strings]).tolist()
        suffixes = sorted((s[i:], end - len(s) + i) for s, end in zip(strings, ends, strict=True) for i in range(len(s)))
        neighbour, length = RunLengthIndex.build(strings).matching_statistics()
        for (before, other), (suffix, place) in zip(suffixes, suffixes[1:], strict=False):
            assert (neighbour[place], length[place]) == (other, len(os.path.commonprefix([before, suffix])))


def test_repeats_equal_a_search_over_all_strings(spark):
    words = ["lorem ", "ipsum ", "é", "sit amet ", "x" * 40]
    passages = _noise(5, words, 8)
    chosen = random.Random(6)
    rows = [(i, "".join(chosen.choice(passages) + chosen.choice(["", "#", str(i)]) for _ in range(chosen.randint(0, 6)))) for i in range(150)]
    seen, want = set(), {}
    for i, text in rows:
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - repeats.LENGTH + 1):
            string = data[at : at + repeats.LENGTH]
            if string in seen:
                gone[at : at + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(string)
        want[i] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()} == want


def test_mix_meets_capped_targets_and_repeats_itself(spark):
    rows = [(i, ["a", "b", "c", None][min(i % 10, 3)], "w " * (1 + i % 7)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix_sources(docs).collect()
    taken, target, size = Counter(), {}, {}
    for r in found:
        taken[r.source_size] += r.taken
        target[r.source_size], size[r.source_size] = r.target, r.source_size
        assert r.taken <= 3 * r.size
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * s + 1e-6 and abs(taken[s] - target[s]) <= 20 for s in size)
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(7)).collect())


def test_fingerprints_survive_edits(spark):
    chosen = random.Random(4)
    story = " ".join(chosen.choice(["the", "of", "and", "house", "river", "stone", "wind", "light", "door", "song"]) for _ in range(300))
    edited, other = story.replace("river", "sea", 3), " ".join(story.split()[::-1])
    row = spark.createDataFrame([(story, edited, other)], "a string, b string, c string")
    sets = [fingerprints.signatures(F.col(c)) for c in "abc"]
    same, near, far = row.select(*[fingerprints.likeness(sets[0], s) for s in sets]).first()
    assert same == 1.0 and near > 0.7 and far < near


def test_near_copies_with_seven_and_eight_chains_are_alike(spark):
    parts = [f"the stone{i} bridge{i}" for i in range(8)]
    row = spark.createDataFrame([(" ".join(parts), " ".join(parts[:-1]))], "a string, b string")
    near = row.select(fingerprints.likeness(*[fingerprints.signatures(F.col(c)) for c in "ab"])).first()[0]
    assert near == pytest.approx(7 / 8)


def test_signatures_equal_a_plain_walk_over_the_words(spark):
    common = set(fingerprints.COMMON_WORDS.split())
    texts = _noise(9, ["the ", "of\t", " and", "And ", "house ", "river\n", "é ", "  ", "a ", "stone"], 300, 14) + ["the " * 30_000 + "end of", "word"]

    def plain(text: str) -> set:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        content = [i for i, w in enumerate(words) if w not in common or i == len(words) - 1]
        after = {i: words[j] for i, j in zip(content, content[1:])}
        return {(words[i - 1] if i and words[i - 1] in common else "", words[i], after.get(i, "")) for k, i in enumerate(content) if k == 0 or words[i - 1] in common}

    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    hashed = lambda s: F.xxhash64(F.when(s["a"] != "", F.concat(s["a"], F.lit(fingerprints.TIE), s["w"])).otherwise(s["w"]), s["n"])
    want = spark.createDataFrame([(i, sorted(plain(t))) for i, t in enumerate(texts)], "i int, s array<struct<a: string, w: string, n: string>>")
    rows = docs.join(want, "i").select("text", "s", fingerprints.signatures(F.col("text")).alias("found"), F.array_sort(F.transform("s", hashed)).alias("want"))
    for r in rows.collect():
        assert r.found == r.want if r.s else len(r.found) == 1


def test_control_strings_in_chats_can_be_read_back(spark):
    texts = _noise(7, ["<", "|", "<|", "\\", "[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "<|im_end|>", "a", "\n"], 300, 8)
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    records = rows.select("t", F.to_json(F.struct(F.col("t").alias("prompt"), F.col("t").alias("response"))).alias("record"))
    done = chat.format_conversations(records).select("t", "layout", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for r in done.collect():
        assert r.layout == "prompt" and [tuple(t) for t in r.turns] == [("user", r.t), ("assistant", r.t)] and r.loss == [r.t]


def test_text_statistics_equal_a_plain_count(spark):
    texts = _noise(8, ["a", "b", " ", "\n", "a b a ", "#", "$", "é", "　"], 400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.text_statistics(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        lines = [x for x in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_learned_rules_find_planted_thresholds(spark):
    values = np.random.default_rng(1).random((3000, 2))
    table = dict(zip(["symbols_per_char", "repeated_words"], values.T, strict=True))
    bad = (table["symbols_per_char"] > 0.8) | (table["repeated_words"] > 0.9)
    rules = quality.learn_rules(table, bad)
    caught = np.logical_or.reduce([quality._covers(r, table, len(bad)) for r in rules])
    assert (caught == bad).mean() > 0.97
    assert quality.learn_rules(table, np.zeros(3000, bool)) == []
