"""Byte-level BPE: exact token ids by dynamic programming over prefixes.

Merging a text pair by pair has one outcome, so every prefix of a piece of
text has exactly one last token.  A token ending at a prefix is that last
token when it is *compatible* with the last token of the prefix before it:
merging the two tokens' bytes again gives just these two.  One pass of a
suffix-matching automaton over the piece lists the tokens that end at each
position; the compatible one is stored, and following the stored tokens
back from the end gives the ids.  The work is linear in the piece's length.

Texts are cut into pieces (words with the space before them, numbers,
symbol runs, white space) for a whole Arrow column at once, and each
distinct piece of a chunk is encoded once.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken

from starloom.llm.words import _BYTE_VALUES, _BYTES, chunks, range_hashes

CACHED = 400_000
SLOTS = 1 << 20

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space, or other."""
    kinds = np.full(0x110000, _OTHER, dtype=np.uint8)
    every = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            kinds[[ord(c) for c in m[0]]] = kind
    return kinds


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for the 256 bytes in vocabulary files:
    printable Latin-1 characters stand for themselves, the others take the
    code points from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes text columns: cuts them into pieces and encodes each new piece once.

    Known pieces sit in a table of SLOTS places addressed by their 64-bit
    hash, so a column is looked up with a few array operations; a newer piece
    takes the place of an older one.  Subclasses say how new pieces are
    encoded (:meth:`new_ids`).
    """

    def __init__(self, spec: dict):
        self.special = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
        self.slot_hash = np.zeros(SLOTS, dtype=np.uint64)
        self.slot_begin = np.zeros(SLOTS, dtype=np.int32)
        self.slot_size = np.zeros(SLOTS, dtype=np.int32)
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.used = 0

    def new_ids(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        raise NotImplementedError

    def encode_new(self, pieces: list[bytes]) -> tuple[Sequence[int], list[int]]:
        """Ids of several new pieces, one after the other, and how many each has."""
        found, sizes = array("I"), []
        for piece in pieces:
            ids = [self.special[piece]] if piece in self.special else self.new_ids(piece)
            sizes.append(len(ids))
            found.extend(ids)
        return found, sizes

    def places(self, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, blob: bytes) -> tuple:
        """Where in ``self.ids`` the ids of each piece begin, and how many they are."""
        if self.used > 8 * SLOTS:
            self.slot_hash[:], self.used = 0, 0
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        begins, sizes = self.slot_begin[slots], self.slot_size[slots]
        missing = np.flatnonzero(self.slot_hash[slots] != hashes)
        if len(missing):
            new, at, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            found, each = self.encode_new([blob[a:b] for a, b in zip(begin[missing[at]].tolist(), end[missing[at]].tolist())])
            each = np.array(each)
            total = self.used + len(found)
            if total > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(total, dtype=np.uint32)])
            self.ids[self.used : total] = found
            at = self.used + np.cumsum(each) - each
            self.used = total
            begins[missing], sizes[missing] = at[which], each[which]
            slots = (new & np.uint64(SLOTS - 1)).astype(np.int64)
            slots, first = np.unique(slots, return_index=True)
            self.slot_hash[slots], self.slot_begin[slots], self.slot_size[slots] = new[first], at[first], each[first]
        return begins, sizes

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Ids of a text column, chunk by chunk: the position of the chunk's
        first text, all its ids, and each text's bounds in them."""
        for first, data, offsets in chunks(texts):
            blob = data.tobytes()
            begin = piece_starts(blob, data, offsets, list(self.special))
            end = np.append(begin[1:], len(data))
            hashes = range_hashes(_BYTE_VALUES[data], begin, end, _BYTES)
            begins, sizes = self.places(hashes, begin, end, blob)
            ids, ends = gather(self.ids, begins, sizes)
            yield first, ids, np.append(0, ends)[np.searchsorted(begin, offsets)]


class Vocabulary(Encoder):
    """A byte-level BPE vocabulary, read from the JSON text of a tokenizer file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        super().__init__(spec)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        size = max([*ids.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in ids.items():
            self.bytes_of[i] = bytes(letters[c] for c in token)
        self.byte_ids = [0] * 256
        for i, b in enumerate(self.bytes_of):
            if len(b) == 1:
                self.byte_ids[b[0]] = i
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.ending = ahocorasick.Automaton()
        for i, b in enumerate(self.bytes_of):
            if b and self.merged(b) == [i]:
                self.ending.add_word(b.decode("latin-1"), (i, len(b)))
        self.ending.make_automaton()
        for content, i in self.special.items():
            self.bytes_of[i] = content
        self.flat = np.frombuffer(b"".join(self.bytes_of), dtype=np.uint8)
        self.lengths = np.array([len(b) for b in self.bytes_of])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.pairs: dict[tuple[int, int], bool] = {}

    def merged(self, piece: bytes) -> list[int]:
        """Tokens of a short piece by merging its best-ranked pairs in turn."""
        parts = [self.byte_ids[b] for b in piece]
        none = (len(self.merges), -1)
        while len(parts) > 1:
            found = [self.merges.get(p, none) for p in zip(parts, parts[1:])]
            best = min(found)
            if best is none or best[1] < 0:
                break
            at = found.index(best)
            parts[at : at + 2] = [best[1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when they stand side by side."""
        fits = self.merged(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
        if len(self.pairs) >= CACHED:
            self.pairs.clear()
        self.pairs[left, right] = fits
        return fits

    def new_ids(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the last token of every prefix, then back from the end."""
        last, size = [-1] * len(piece), [0] * len(piece)
        for end, (token, length) in self.ending.iter(piece.decode("latin-1")):
            if last[end] < 0:
                if length <= end:
                    pair = last[end - length], token
                    fits = self.pairs.get(pair)
                    if not (self.compatible(*pair) if fits is None else fits):
                        continue
                last[end], size[end] = token, length
        out, at = [], len(piece) - 1
        while at >= 0:
            out.append(last[at])
            at -= size[at]
        return out[::-1]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of a run of ids, and where each id's bytes end."""
        return gather(self.flat, self.begins[ids], self.lengths[ids])


def gather(flat: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the slices ``flat[begins[i]:begins[i] + sizes[i]]``; also where each ends."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(begins - (ends - sizes), sizes) + np.arange(total)], ends


def piece_starts(blob: bytes, data: np.ndarray, offsets: np.ndarray, special: list[bytes]) -> np.ndarray:
    """Byte positions at which the pieces of a chunk of texts begin.

    Pieces are the contractions 's 't 're 've 'm 'll 'd; runs of letters, of
    numbers or of other symbols, each with one space before it if there is
    one; and white space, whose last character before a visible one stands
    apart.  Special tokens are pieces of their own.
    """
    if not len(data):
        return np.empty(0, dtype=np.int64)
    codes = np.frombuffer(blob.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
    n = len(codes)
    edge = np.zeros(n + 4, dtype=bool)  # where a text or special token begins or ends
    edge[np.searchsorted(at, offsets)] = True
    edge[n:] = True
    spans = []
    for word in special:
        p = blob.find(word)
        while p >= 0:
            a, b = np.searchsorted(at, (p, p + len(word)))
            if not edge[a + 1 : b].any():
                spans.append((a, b))
            p = blob.find(word, p + len(word))
    for a, b in spans:
        edge[[a, b]] = True
    kind = _classes()[codes]
    space = kind == _SPACE
    start = edge[: n + 4].copy()
    visible_next = np.zeros(n, dtype=bool)
    visible_next[:-1] = ~space[1:] & ~edge[1:n]
    start[1:n] |= np.where(
        space[1:], ~space[:-1] | visible_next[1:], np.where(space[:-1], codes[:-1] != 32, kind[1:] != kind[:-1])
    )
    quotes = np.flatnonzero((codes == 39) & start[:n])
    if len(quotes):
        after = np.append(codes, [0, 0, 0])
        one, two = after[quotes + 1], after[quotes + 2]
        inside = ~edge[quotes + 1]
        short = inside & np.isin(one, [ord(c) for c in "stmd"])
        long = inside & ~edge[quotes + 2] & np.logical_or.reduce(
            [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        )
        for found, size in ((quotes[short], 2), (quotes[long], 3)):
            start[found + 1] = False
            start[found + size] = True
    for a, b in spans:
        start[a + 1 : b] = False
    return at[np.flatnonzero(start[:n])]


class LibraryEncoder(Encoder):
    """The same ids with new pieces encoded by tiktoken, for jobs that only need them fast.

    For vocabularies whose ids follow the order of their merges.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        super().__init__(spec)
        letters, ids = _byte_letters(), spec["model"]["vocab"]
        made = [ids["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in spec["model"]["merges"]]
        if made != sorted(made) or (made and made[0] < max(ids[letter] for letter in letters)):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        ranks = {bytes(letters[c] for c in token): i for token, i in ids.items() if token.encode() not in self.special}
        self.library = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def new_ids(self, piece: bytes) -> list[int]:
        return self.library.encode_ordinary(piece.decode())


@lru_cache(maxsize=1)
def library_encoder(text: str) -> LibraryEncoder:
    """The library's encoder for a tokenizer file's text, built once in each process."""
    return LibraryEncoder(text)


@lru_cache(maxsize=1)
def vocabulary(text: str) -> Vocabulary:
    """The vocabulary of a tokenizer file's text, built once in each process."""
    return Vocabulary(text)
