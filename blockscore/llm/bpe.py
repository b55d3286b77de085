"""Byte-level BPE as a streaming transducer with bounded lookahead.

Merges inside one piece of text can be undone by what follows it, but only so
far back: a merge changes only because a merge of lower rank to its right did.
``sufficient_lookahead`` follows these chains through the merge list and gives
the most bytes that one can span (Berglund and van der Merwe, "Formalizing BPE
Tokenization"). A token that ends at least that far before the end of the bytes
read is final, so a word of any length is encoded with constant working memory.

Decoding feeds the tokens' bytes to an incremental UTF-8 decoder, which holds at
most one unfinished character.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched, repeat
from operator import add
from string import punctuation
from typing import NamedTuple

import regex
import tiktoken

# Where the byte-level tokenizers split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Before white space behind a visible character, the tokenizer always splits.
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
BLOCK = 4096
STRETCH = 1 << 16
SHORT = 32
CACHED = 400_000
_PAIR = 32


def byte_characters() -> dict[str, int]:
    """The characters by which vocabulary files write bytes: printable Latin-1 bytes
    stand for themselves, the others for code points from 256 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after which no further text can change a token, for merges in rank order."""
    # inside: each token with its parts, by the offset at which they end.
    inside: dict[bytes, list[tuple[bytes, int]]] = {}
    reach: dict[bytes, int] = {}
    most = 1
    for left, right in merges:
        parts = inside.get(right) or [(right, len(right))]
        chain = max(len(right), max(end + reach.get(part, 0) for part, end in parts))
        whole = left + right
        inside.setdefault(whole, [
            *(inside.get(left) or [(left, len(left))]),
            *((part, len(left) + end) for part, end in parts), (whole, len(whole))])
        reach[left] = max(reach.get(left, 0), chain)
        most = max(most, chain)
    return most


class Vocabulary(NamedTuple):
    """Ids of all tokens, merges in rank order, and ids of special tokens."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int]


def read_vocabulary(text: str) -> Vocabulary:
    """The JSON text of a byte-level BPE vocabulary."""
    spec, of = json.loads(text), byte_characters()
    raw = lambda token: bytes(of[c] for c in token)
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    return Vocabulary({raw(t): i for t, i in spec["model"]["vocab"].items() if all(c in of for c in t)},
                      [(raw(a), raw(b)) for a, b in pairs],
                      {t["content"]: t["id"] for t in spec.get("added_tokens", [])})


class _Units(dict):
    """Packed ids of a space or line break with what follows it, encoded on first use."""

    def __init__(self, bpe: Bpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, unit: str) -> bytes:
        word = unit.rstrip(punctuation)
        if unit.isalpha():  # one piece
            packed = b"".join(self.bpe.piece(f" {unit}"))
        elif word.isalpha() and len(unit) <= SHORT:  # two pieces
            packed = self[word] + self.bpe.merge(unit[len(word):].encode())
        else:
            packed = b"".join(self.bpe.pieces(unit if unit[:1] == "\n" else " " + unit))
        if len(unit) <= SHORT:
            if len(self) >= CACHED:
                self.clear()
            self[unit] = packed
        return packed


class Bpe:
    """Encoder and decoder for the JSON text of a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: str):
        ids, merges, self.special = read_vocabulary(vocabulary)
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.ranks = {ids[a] << _PAIR | ids[b]: (rank, ids[a + b])
                      for rank, (a, b) in reversed([*enumerate(merges)])}
        # For short pieces, ids are characters and a merge replaces two by one.
        self.start = [chr(i) for i in self.byte_ids]
        self.rules = [chr(ids[a + b]) for a, b in merges]
        self.rule_of = {chr(ids[a]) + chr(ids[b]): k
                        for k, (a, b) in reversed([*enumerate(merges)])}
        self.lookahead = sufficient_lookahead(merges)
        self.bytes_of = {i: t for t, i in ids.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.split = regex.compile(SPLIT)
        self.apart = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") \
            if self.special else None
        # Text with single spaces and line breaks only can be cut before each of them.
        self.irregular = re.compile(r"\s\s|[^\S \n]")
        self.units = _Units(self)

    def merge(self, word: bytes) -> bytes:
        """Packed ids of some bytes, merged as a whole: lowest rank first, leftmost first."""
        if len(word) > SHORT:
            return array("I", self._merge_by_heap(word)).tobytes()
        # For a few bytes, a plain list of the pairs' ranks, changed beside each merge, is
        # faster than keeping them in order.
        ids, rank, none = [self.start[b] for b in word], self.rule_of.get, len(self.rules)
        ranks = [*map(rank, map(add, ids, ids[1:]), repeat(none))]
        while (best := min(ranks, default=none)) < none:
            k = ranks.index(best)
            ids[k] = merged = self.rules[best]
            del ids[k + 1], ranks[k]
            if k:
                ranks[k - 1] = rank(ids[k - 1] + merged, none)
            if k < len(ranks):
                ranks[k] = rank(merged + ids[k + 1], none)
        return "".join(ids).encode("utf-32-le", "surrogatepass")

    def _merge_by_heap(self, word: bytes) -> list[int]:
        ids: list[int] = [self.byte_ids[b] for b in word]
        n, ranks = len(ids), self.ranks
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(*found, k, pair) for k in range(n - 1)
                if (found := ranks.get(pair := ids[k] << _PAIR | ids[k + 1]))]
        heapq.heapify(heap)
        while heap:
            _, merged, k, pair = heapq.heappop(heap)
            right = after[k]
            if right >= n or ids[k] < 0 or ids[k] << _PAIR | ids[right] != pair:
                continue
            ids[k], ids[right] = merged, -1
            after[k] = following = after[right]
            if following < n:
                before[following] = k
                if found := ranks.get(pair := merged << _PAIR | ids[following]):
                    heapq.heappush(heap, (*found, k, pair))
            if (last := before[k]) >= 0 and (
                    found := ranks.get(pair := ids[last] << _PAIR | merged)):
                heapq.heappush(heap, (*found, last, pair))
        return [i for i in ids if i >= 0]

    def piece(self, text: str, start: int = 0, end: int | None = None) -> Iterator[bytes]:
        """Packed ids of one piece of ``text``, read in blocks; each is given out once final.

        An id is final if it ends ``lookahead`` bytes before what was read, or if the piece
        ends, as most do within their first block."""
        held, end = b"", len(text) if end is None else end
        for at in range(start, end, BLOCK):
            held += text[at:min(at + BLOCK, end)].encode("utf-8", "replace")
            if at + BLOCK >= end:
                yield self.merge(held)
            elif len(held) > 2 * self.lookahead:
                packed, done, count = self.merge(held), 0, 0
                for i in memoryview(packed).cast("I"):
                    if done + len(self.bytes_of[i]) > len(held) - self.lookahead:
                        break
                    done, count = done + len(self.bytes_of[i]), count + 1
                yield packed[:4 * count]
                held = held[done:]

    def pieces(self, text: str) -> Iterator[bytes]:
        """Packed ids of a text without special tokens, piece by piece."""
        for match in self.split.finditer(text):
            yield from self.piece(text, *match.span())

    def emit(self, text: str | None) -> Iterator[bytes]:
        """Ids of a text as little-endian 32-bit integers, stretch by stretch; none for null.

        Only a stretch is held at a time. It ends where the tokenizer always splits, and in a
        longer run without such a place the ids come as they get final."""
        for part in self.apart.split(text or "") if self.apart else [text or ""]:
            if part in self.special:
                yield array("I", [self.special[part]]).tobytes()
                continue
            start = 0
            while start < len(part):
                cut = _BOUNDARY.search(part, start + STRETCH)
                stretch = part[start:cut.start() if cut else None]
                start += len(stretch)
                if self.irregular.search(stretch) or " " not in stretch[1:]:
                    yield from self.pieces(stretch)
                else:
                    first, *units = stretch.replace("\n", " \n").split(" ")
                    yield b"".join([*self.pieces(first), *map(self.units.__getitem__, units)])

    def encode(self, text: str | None) -> bytes:
        """All ids of a text at once."""
        return b"".join(self.emit(text))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of the ids, part by part."""
        decoder = Decoder(self)
        for some in batched(ids, BLOCK):
            yield decoder.add(some)
        yield decoder.add([], last=True)


class Decoder:
    """Text from ids that arrive in parts; what is held is one unfinished character at most.
    Bytes that are no UTF-8 become U+FFFD. Ids outside the vocabulary stand for nothing."""

    def __init__(self, bpe: Bpe):
        self.bytes_of = bpe.bytes_of
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def add(self, ids: Iterable[int], last: bool = False) -> str:
        return self.state.decode(b"".join(map(self.bytes_of.get, ids, repeat(b""))), last)


def library_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The tokenizer library's encoder for the same vocabulary. It needs ids in merge order."""
    ids, merges, special = read_vocabulary(vocabulary)
    ranks = {t: i for t, i in ids.items() if i not in {*special.values()}}
    ordered = [ranks[a + b] for a, b in merges]
    if ordered != sorted(ordered):
        raise ValueError("the vocabulary's ids don't follow its merges")
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


_LOADED: dict[int, Bpe] = {}


def loaded(vocabulary: str) -> Bpe:
    """The encoder of a vocabulary, built once per worker process."""
    key = hash(vocabulary)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Bpe(vocabulary)
    return _LOADED[key]
