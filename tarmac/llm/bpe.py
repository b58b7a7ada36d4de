"""Exact byte-level BPE encoding and decoding of whole texts.

Encoding does not replay merges. An Aho-Corasick automaton over the vocabulary gives, for every byte of a
pre-token, the longest token that starts there. The encoder walks from left to right, keeps the longest
match that is compatible with the token before it, falls back to shorter ones, and steps back when none
fits. Two tokens are compatible if merging their joined bytes from scratch ends in exactly those two; a
sequence whose neighbours are all compatible is the one that merging gives. A position found to be a dead
end is never tried again, so the time is linear in the length of the text.

Decoding looks ids up in an offset table over one buffer that holds the bytes of all tokens.

Words repeat, so texts are encoded a block at a time. Each different pre-token of a block is encoded once, all of
them walking in step with array operations, and its ids are copied to all its places.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Unicode white space, as the tokenizer's ``\s`` understands it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = regex.compile(
    rf" ?\p{{L}}+| ?\p{{N}}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: A blank that does not open a word: it belongs to a longer run of white space.
LOOSE_BLANK = regex.compile(rf" (?:[{SPACE}]|\Z)")
#: A word that makes one pre-token with the blank before it.
ONE_PIECE = regex.compile(rf"\p{{L}}+|\p{{N}}+|[^{SPACE}\p{{L}}\p{{N}}]+")
#: Characters of a block of texts; a longer text is a block of its own.
BLOCK = 1 << 21
#: Pre-tokens that walk in step, and the most bytes of one; longer ones walk alone.
IN_STEP = 1 << 14
LONGEST_IN_STEP = 64
#: Pairs of tokens remembered by each of the two walks: a power of two for the one in step, and entries of a dict.
PAIR_BITS = 20
REMEMBERED = 50_000
DECODED_AT_ONCE = 1 << 18


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file, mapped to the byte.

    Printable Latin-1 bytes stand for themselves; the others take the letters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class FittingTokens:
    """Remembers ``compute(left, token)`` for many pairs of tokens; a newer pair may take the place of an older one."""

    def __init__(self, compute):
        self.compute = compute
        self.pairs = np.full(1 << PAIR_BITS, -1, np.int64)
        self.found = np.empty(1 << PAIR_BITS, np.int32)

    def find(self, left: np.ndarray, token: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | token
        places = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        found = self.found[places]
        new = np.flatnonzero(self.pairs[places] != pairs)
        if len(new):
            fresh, first, where = np.unique(pairs[new], return_index=True, return_inverse=True)
            values = np.array([self.compute(x >> 32, x & 0xFFFFFFFF) for x in fresh.tolist()], np.int32)
            found[new] = values[where]
            # Of the pairs that share a place, one is kept.
            taken, kept = np.unique(places[new][first], return_index=True)
            self.pairs[taken], self.found[taken] = fresh[kept], values[kept]
        return found


class Decoder:
    """The bytes of all tokens in one buffer, and where each token starts."""

    def __init__(self, pieces: list[bytes]):
        self.starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.buffer = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; ids outside the vocabulary stand for nothing."""
        parts = []
        ids = ids[(ids >= 0) & (ids < len(self.starts) - 1)]
        for part in np.split(ids, range(DECODED_AT_ONCE, len(ids), DECODED_AT_ONCE)):
            start = self.starts[part]
            length = self.starts[part + 1] - start
            ends = np.cumsum(length)
            parts.append(self.buffer[np.arange(length.sum()) + np.repeat(start - ends + length, length)].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


def read_pieces(spec: dict) -> list[bytes]:
    """The bytes of every token by id, added tokens included."""
    letters = byte_letters()
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = [b""] * (max([*spec["model"]["vocab"].values(), *added.values()]) + 1)
    for token, i in spec["model"]["vocab"].items():
        pieces[i] = token.encode() if token in added else bytes(letters[c] for c in token)
    for content, i in added.items():
        pieces[i] = content.encode()
    return pieces


class BytePairTokenizer:
    """A byte-level BPE vocabulary read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        letters = byte_letters()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has added tokens that absorb neighbouring text")
        as_bytes = lambda token: bytes(letters[c] for c in token)
        ids = {as_bytes(token): i for token, i in model["vocab"].items() if token not in added}
        size = max([*ids.values(), *added.values()]) + 1

        self.pieces: list[bytes] = [b""] * size
        for piece, i in ids.items():
            self.pieces[i] = piece
        self.halves: list[tuple[int, int] | None] = [None] * size
        self.made_at = [-1] * size
        self.merged_at: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (as_bytes(x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            both = ids[left], ids[right]
            self.merged_at[both] = rank
            self.halves[ids[left + right]] = both
            self.made_at[ids[left + right]] = rank

        self.automaton = ahocorasick.Automaton()
        for piece, i in ids.items():
            self.automaton.add_word(piece.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter = [next((ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in ids), -1) for p in self.pieces]
        self.compatible_pairs: dict[tuple[int, int], bool] = {}

        self.added = added
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

        self.sizes = list(map(len, self.pieces))
        for content, i in added.items():
            self.sizes[i] = len(content.encode())
        self.size_table, self.shorter_table = np.array(self.sizes, np.int32), np.array(self.shorter, np.int32)
        self.fitting = FittingTokens(self.longest_compatible)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens from scratch ends in exactly these two.

        Undoes the merges inside both, latest first, and looks at the two tokens that meet at the border
        at each moment: if a merge of those two was due before the merge just undone, it would have come
        first and crossed the border. Equal merges happen from left to right.
        """
        a, b, before, fits = left, right, len(self.merged_at), True
        while True:
            if self.merged_at.get((a, b), before) < before:
                fits = False
                break
            if self.made_at[a] > self.made_at[b]:
                before, a = self.made_at[a], self.halves[a][1]
            elif self.halves[b]:
                before, b = self.made_at[b] + 1, self.halves[b][0]
            else:
                break
        if len(self.compatible_pairs) >= REMEMBERED:
            self.compatible_pairs.clear()
        self.compatible_pairs[left, right] = fits
        return fits

    def longest_compatible(self, left: int, token: int) -> int:
        """The longest of ``token`` and the tokens it starts with that can follow ``left``, or -1."""
        while token >= 0 and not self.compatible(left, token):
            token = self.shorter[token]
        return token

    def encode_bytes(self, piece: bytes) -> array:
        """The token ids of one pre-token."""
        n, sizes, shorter, known = len(piece), self.sizes, self.shorter, self.compatible_pairs
        longest = [-1] * n
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - sizes[token]] = token  # later matches from the same start are longer
        found: list[int] = []
        dead = bytearray(n + 1)
        at, last = 0, -1
        while at < n:
            token = longest[at]
            while True:
                while token >= 0:
                    end = at + sizes[token]
                    if not dead[end]:
                        if last < 0:
                            break
                        fits = known.get((last, token))
                        if self.compatible(last, token) if fits is None else fits:
                            break
                    token = shorter[token]
                if token >= 0:
                    break
                dead[at] = 1
                token = found.pop()
                last = found[-1] if found else -1
                at -= sizes[token]
                token = shorter[token]
            found.append(token)
            at, last = end, token
        return array("i", found)

    def _longest_matches(self, joined: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The longest token that starts at each byte and ends before the byte's stop."""
        matches = np.fromiter(chain.from_iterable(self.automaton.iter(joined.tobytes().decode("latin-1"))), np.int32).reshape(-1, 2)
        ends, tokens = matches[:, 0] + 1, matches[:, 1]
        starts = ends - self.size_table[tokens]
        inside = ends <= stops[starts]
        longest = np.empty(len(joined), np.int32)
        longest[starts[inside]] = tokens[inside]  # later matches from the same start are longer
        return longest

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """The token ids of each pre-token; a piece that is the string of an added token becomes that token."""
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(pieces).to_numpy(), dtype=np.int64)])
        joined = np.frombuffer("".join(pieces.to_pylist()).encode(), np.uint8)
        begin, stop = bounds[:-1], bounds[1:]
        placed = np.full(len(joined), -1, np.int32)  # the token that starts at each byte
        added = np.flatnonzero(pc.is_in(pieces, pa.array(self.added, pa.string())))
        placed[begin[added]] = [self.added[pieces[i].as_py()] for i in added]
        long = np.setdiff1d(np.flatnonzero(stop - begin > LONGEST_IN_STEP), added)
        for i in long:
            ids = np.array(self.encode_bytes(joined[begin[i] : stop[i]].tobytes()))
            placed[stop[i] - np.cumsum(self.size_table[ids][::-1])[::-1]] = ids
        short = np.setdiff1d(np.arange(len(pieces)), np.concatenate([added, long]))
        self._walk_in_step(joined, np.repeat(stop, stop - begin), begin[short], stop[short], placed)
        count = np.concatenate([[0], np.cumsum(placed >= 0)])
        return pa.ListArray.from_arrays(pa.array(count[bounds], pa.int32()), pa.array(placed[placed >= 0]))

    def _walk_in_step(self, joined: np.ndarray, stops: np.ndarray, begin: np.ndarray, stop: np.ndarray, placed: np.ndarray) -> None:
        """Puts the tokens of the pieces from ``begin`` to ``stop`` where they start, by the steps of ``encode_bytes``."""
        if not len(begin):
            return
        longest, sizes, shorter = self._longest_matches(joined, stops), self.size_table, self.shorter_table
        dead = np.zeros(len(joined) + 1, bool)
        came_from = np.zeros(len(joined) + 1, np.int64)
        at, last, token = begin, np.full(len(begin), -1, np.int32), longest[begin]
        while len(at):
            follows = np.flatnonzero((last >= 0) & (token >= 0))
            token[follows] = self.fitting.find(last[follows], token[follows])
            stuck = token < 0
            end = np.where(stuck, at, at + sizes[token])
            fits = ~stuck & ~dead[end]
            placed[at[fits]] = token[fits]
            came_from[end[fits]] = at[fits]
            back = np.flatnonzero(stuck)
            dead[at[back]] = True
            end[back] = came_from[at[back]]
            token[back] = placed[end[back]]
            placed[end[back]] = -1
            # After a step back, the token before the one taken away is the last.
            before = np.where(end[back] > begin[back], placed[came_from[end[back]]], -1)
            last = np.where(fits, token, last)
            last[back] = before
            at = np.where(fits | stuck, end, at)
            going = np.flatnonzero(at < stop)
            at, last, begin, stop = at[going], last[going], begin[going], stop[going]
            token = np.where(fits[going], longest[at], shorter[token[going]])

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text; strings of added tokens inside it are pieces of their own."""
        if not any(x in text for x in self.added):
            return PRE_TOKEN.findall(text)
        return list(chain.from_iterable([x] if x in self.added else PRE_TOKEN.findall(x) for x in self.added_pattern.split(text)))

    def encode_block(self, texts: list[str]) -> pa.ListArray:
        """The ids of each whole text; strings of added tokens inside it become those tokens."""
        pieces, counts, rests = [], [], []
        for text in texts:
            # Where every blank opens a pre-token, the words between blanks can be looked up whole.
            whole = LOOSE_BLANK.search(text) or any(x in text for x in self.added)
            first, blank, rest = (text, "", "") if whole else text.partition(" ")
            found = self.split(first)
            pieces += found
            counts.append(len(found))
            rests.append(rest if blank else None)
        split = pc.split_pattern(pa.array(rests, pa.string()), " ")
        words = split.values.dictionary_encode()
        for word in words.dictionary.to_pylist():
            if ONE_PIECE.fullmatch(word):
                pieces.append(" " + word)
                counts.append(1)
            else:
                found = PRE_TOKEN.findall(" " + word)
                pieces += found
                counts.append(len(found))

        pieces = pa.array(pieces, pa.string()).dictionary_encode()
        different = pieces.dictionary
        known = [self.encode_pieces(different.slice(i, IN_STEP)) for i in range(0, len(different), IN_STEP)]
        found = pa.concat_arrays([*known, pa.array([], pa.list_(pa.int32()))]).take(pieces.indices)
        parts = pa.ListArray.from_arrays(found.offsets.take(pa.array(np.cumsum([0, *counts]))), found.values)
        # The start of each text stands before its words.
        starts, n = split.offsets.to_numpy(), len(texts)
        order = np.insert(words.indices.to_numpy() + n, starts[:-1], np.arange(n))
        found = parts.take(pa.array(order))
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(starts + np.arange(n + 1))), found.values)

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        return self.encode_block([text]).values.to_numpy()


def blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about ``BLOCK`` characters."""
    block, size = [], 0
    for x in texts:
        text = x.as_py() or ""
        if block and size + len(text) > BLOCK:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


@lru_cache(maxsize=2)
def load_decoder(path: str) -> Decoder:
    """The decoder of the tokenizer at ``path``, read once per Python process."""
    with open(path, encoding="utf-8") as file:
        return Decoder(read_pieces(json.load(file)))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> BytePairTokenizer:
    """The tokenizer at ``path``, read once per Python process."""
    return BytePairTokenizer(path)


def encoded(text: Column, tokenizer_path: str) -> Column:
    """The token ids of ``text`` as ``array<int>``; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(tokenizer_path)
        return pa.concat_arrays([*map(tokenizer.encode_block, blocks(texts)), pa.array([], pa.list_(pa.int32()))])

    # Marked as not deterministic so that Spark encodes once where several columns use the ids.
    return encode_texts.asNondeterministic()(text)


def decoded(token_ids: Column, tokenizer_path: str) -> Column:
    """The text that ``token_ids`` stand for, added tokens included; no ids or null give an empty text."""

    @F.arrow_udf("string")
    def decode_ids(lists: pa.Array) -> pa.Array:
        decoder = load_decoder(tokenizer_path)
        empty = np.empty(0, np.int32)
        return pa.array([decoder.decode(x.values.drop_null().to_numpy(zero_copy_only=False) if x.is_valid else empty) for x in lists], pa.string())

    return decode_ids(token_ids)


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds to every row the token ids of its whole ``text``, replacing a column named ``ids`` if there is one.

    Null and empty texts get an empty array. Rows are independent: repeated rows give repeated results.
    """
    return docs.withColumn(ids, encoded(F.col(text), tokenizer_path))


def decode_documents(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """Adds to every row the text that its ``ids`` stand for, replacing a column named ``text`` if there is one."""
    return docs.withColumn(text, decoded(F.col(ids), tokenizer_path))
