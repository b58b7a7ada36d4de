"""Linked tokens of two tokenizers equal those of a plain version."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tarmac.llm import alignment
from tarmac.llm.bpe import byte_letters

SCHEMA = "doc_id long, text string, digest int"


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(docs: list[tuple], paths: tuple[str, str]) -> list[tuple]:
    """The measures of every document, token by token."""
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    letters = byte_letters()
    texts = []
    for i, text, *_ in docs:
        whole = (" " + (text or "")).encode()
        a = [(t, bytes(letters[c] for c in first.id_to_token(t))) for t in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(t, second.id_to_piece(t)) for t in second.encode(text or "")]
        b = [(t, bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode()) for t, p in pieces]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        groups, left, right, at_a, at_b = [], [], [], 0, 0
        b = iter(b)
        for t, piece in a:
            left.append(t)
            at_a += len(piece)
            while at_b < at_a:
                t, piece = next(b)
                right.append(t)
                at_b += len(piece)
            if at_a == at_b:
                groups.append((left, right))
                left, right = [], []
        texts.append((i, groups))
    holding = Counter(pair for _, groups in texts for pair in {(x, y) for left, right in groups for x in left for y in right})
    highest = defaultdict(int)
    for (x, _), n in holding.items():
        highest[x] = max(highest[x], n)
    rows = []
    for i, groups in texts:
        links = [(x, y) for left, right in groups for x in left for y in right]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((
            i, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(holding[p] == highest[p[0]] for p in links), sum(holding[p] for p in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    return rows


@pytest.mark.parametrize("common", [0, 20, 300_000])
def test_alignment_equals_plain_version(spark, paths, common, monkeypatch):
    monkeypatch.setattr(alignment, "TEXT_AT_ONCE", 200)
    monkeypatch.setattr(alignment.common_pairs, "__defaults__", (common,))
    texts = [
        "The quick brown fox", "The quick brown fox", "The quick brown fox", "the  unbelievable\n\n tokenizations", None, "", " ", "\n",
        "Größe 日本語 🎉🎉 naïve", "</s> <|endoftext|> [INST]", "▁ changed by one side", "null\0byte", "aaaaaaaaaaaaaaaaaaaaaaaaaaab" * 20,
        " " * 500 + "x", "it's 12345 o'clock, isn't it?", "word " * 400,
    ]
    docs = [(i % 14, text, 1) for i, text in enumerate(texts)] + [(None, "The quick brown fox", None)]
    got = alignment.align_tokenizers(spark.createDataFrame(docs, SCHEMA), *paths)
    assert Counter(map(tuple, got.collect())) == Counter(plain(docs, paths))


def test_empty_table(spark, paths):
    assert alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *paths).isEmpty()
