"""Token ids of BPE vocabularies that fold case, drop white space and mark word ends.

Such a tokenizer gives a text the ids of its words one after the other, so
each distinct word of a chunk is encoded once.  New words are encoded
together: folded text has no capitals, so a capital A can stand for the end
of a piece and a capital B for the end of a word.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from starloom.llm.vocabulary import Encoder, _byte_letters, gather
from starloom.llm.words import words

WORD_END = "</w>"
SAMPLE = "It's ΑΣ ǅİ 1½2 é　中文!? <|endoftext|> don'T"


class WordEncoder(Encoder):
    """Encodes text columns with a tokenizer file's word-by-word BPE vocabulary.

    Words with special tokens, or with characters that Python's Unicode
    tables don't know yet, are left to the tokenizers library.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        super().__init__({})
        self.library = Tokenizer.from_str(text)
        self.library.no_truncation()
        self.library.no_padding()
        pieces = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(rf"\n|{pieces}")
        self.tokens = [t["content"] for t in spec["added_tokens"]]
        letters, ranks = _byte_letters(), {}
        for token, i in spec["model"]["vocab"].items():
            ranks[bytes(letters[c] for c in token.removesuffix(WORD_END)) + b"A" * token.endswith(WORD_END)] = i
        self.word_end = ranks[b"B"]
        self.fast = tiktoken.Encoding("words", pat_str="[^AB]*A|B", mergeable_ranks=ranks, special_tokens={})
        sample = [w.encode() for w in SAMPLE.split(" ")]
        if list(self.encode_new(sample)[0]) != self.library.encode(SAMPLE, add_special_tokens=False).ids:
            raise ValueError("this tokenizer doesn't encode folded text word by word")

    def left_out(self, text: str) -> list[str]:
        """The special tokens in a text, and its characters that have no case or composition in Python's Unicode tables yet."""
        return [t for t in self.tokens if t in text] + [c for c in set(text) if unicodedata.category(c) == "Cn"]

    def encode_new(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = b"\n".join(pieces).decode()
        left = {}
        if found := self.left_out(joined):
            split = joined.split("\n")
            left = {i: w for i, w in enumerate(split) if any(x in w for x in found)}
            joined = "\n".join("" if i in left else w for i, w in enumerate(split))
        folded = unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower()
        marked = "".join("B" if m == "\n" else m + "A" for m in self.pieces.findall(folded))
        ids = np.array(self.fast.encode_ordinary(marked + "B"), dtype=np.uint32)
        ends = np.flatnonzero(ids == self.word_end)
        sizes = np.diff(ends, prepend=-1) - 1
        ids = np.delete(ids, ends)
        if left:
            own = np.split(ids, np.cumsum(sizes)[:-1])
            for i, word in left.items():
                own[i] = np.array(self.library.encode(word, add_special_tokens=False).ids, dtype=np.uint32)
                sizes[i] = len(own[i])
            ids = np.concatenate(own)
        return ids, sizes

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for w in words(texts):
            begins, sizes = self.places(w.hashes, w.starts, w.ends, w.data.tobytes())
            ids, ends = gather(self.ids, begins, sizes)
            yield w.first, ids, np.append(0, ends)[w.bounds]


@lru_cache(maxsize=1)
def word_encoder(text: str) -> WordEncoder:
    """The encoder for a tokenizer file's text, built once in each process."""
    return WordEncoder(text)
