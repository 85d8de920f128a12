"""Full training sequences: exact ids, no padding, and the tree's first fit against a plain one."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm import filling
from starloom.llm.tokens import tokenizer_text
from starloom.llm.word_tokens import word_encoder

# Made-up texts, odd characters among them.
TEXTS = [
    None, "", " \n", "one", "It's  Ünï <|endoftext|>x İ ΑΣ Σ １2½ 中文　é é", "same text", "same text",
    *(" ".join(random.Random(i).choices("alpha BETA gamma, 7 d'or".split(), k=i)) for i in range(40)), "long " * 5000,
]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], filling.FILE))


def test_word_ids_equal_the_library(tokenizer):
    library = Tokenizer.from_str(tokenizer)
    pool = ["'s", "'", " ", "\n", "\x1c", "A", "B", "WORD", "é", "É", "Σ", "中", "9", "!!", "<|endoftext|>", "😀", "́", "Ᲊ", "x" * 90]
    texts = [*TEXTS, *("".join(random.Random(i).choices(pool, k=12)) for i in range(500))]
    (_, ids, bounds), = word_encoder(tokenizer).encode(pa.array(texts))
    for text, lo, hi in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[lo:hi].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_words_left_to_the_library_are_found_by_their_characters(tokenizer):
    encoder = word_encoder(tokenizer)
    assert encoder.left_out("plain wörds 中文 " * 1000) == []
    assert set(encoder.left_out("a<|endoftext|>b \u0378 \U0003ffff")) == {"<|endoftext|>", "\u0378", "\U0003ffff"}


def test_tree_finds_the_first_bin_with_room():
    for seed in range(50):
        sizes = [random.Random(seed).randint(1, 20) for _ in range(seed)]
        rooms, found = [], []
        for size in sizes:
            where = next((i for i, r in enumerate(rooms) if r >= size), len(rooms))
            rooms += [20] * (where == len(rooms))
            rooms[where] -= size
            found.append(where)
        assert filling.first_fit(sizes, 20) == found


@pytest.mark.parametrize("group_bytes", [filling.GROUP_BYTES, 2000])
def test_sequences_are_full_and_hold_every_id_once(spark, tokenizer, monkeypatch, group_bytes):
    monkeypatch.setattr(filling, "GROUP_BYTES", group_bytes)
    library = Tokenizer.from_str(tokenizer)
    docs = spark.createDataFrame([(i if i != 4 else None, t, "clash", 0) for i, t in enumerate(TEXTS)], "doc_id int, text string, start string, ids int")
    rows = filling.fill_sequences(docs, tokenizer, size=64, with_ids=True).collect()
    sequences, own = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["length"] == len(ids) and r["ids_crc32"] == zlib.crc32(r["ids"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(ids)))
        own.setdefault(r["doc_id"], []).append((r["start"], ids, r["doc_tokens"]))
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([n for _, n in places]).tolist()
        assert [o for o, _ in places] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    for i, text in enumerate(TEXTS):
        ids = [x for _, part, _ in sorted(own[i if i != 4 else None]) for x in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert {n for *_, n in own[i if i != 4 else None]} == {len(ids)}


def test_equal_rows_and_empty_tables(spark, tokenizer):
    docs = spark.range(300).selectExpr("1 AS doc_id", "'the same' AS text")
    rows = filling.fill_sequences(docs, tokenizer, size=128).collect()
    assert sum(r["length"] for r in rows) == 900
    assert filling.fill_sequences(docs.limit(0), tokenizer).collect() == []
