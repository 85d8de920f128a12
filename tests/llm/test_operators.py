"""Operators on documents: brute force, round trips and held-out accuracy on made-up rows."""

import os
import random
import subprocess
import sys
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm import fingerprints, language, licenses, packing, pages, passages, quality, similarity, tokens, toxicity
from starloom.llm.vocabulary import library_encoder, vocabulary

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, label string, key bigint"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> dict:
    """Made-up texts: odd ones, copies, a near copy and a shared passage."""
    shared, long = prose(1, 40), prose(2, 4000)
    return {
        1: None, 2: "", 3: " \n\t", 4: "one", 5: "it's<|endoftext|>  I'll 12½ 中文 é\x00", 6: long, 7: long,
        8: long.replace("alpha", "changed", 2), 9: f"{prose(3, 30)}\n{shared}\n{prose(4, 30)}", 10: f"{shared} {prose(5, 60)}",
        11: "the MIT License and, again: mit\nlicense", 12: "GNU General Public License", 13: prose(6, 200),
        14: "again " * 70, 15: f"{prose(7, 50)} {'this sentence is said over and over here ' * 20}{prose(8, 50)}",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", None, None, "clash", 0) for i, t in texts.items()] + [(None, "no id", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return tokens.tokenizer_text()


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_tokens_equal_the_library_and_decode_back(docs, texts, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    found = by_id(tokens.encode_texts(docs, tokenizer))
    assert len(found) == len(texts) + 1
    for i, text in texts.items():
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["decoded"] == (text or "")


def test_piece_encoders_agree_on_random_characters(tokenizer):
    pool = ["'s", "'ll", "'", " ", "  ", "\n", "\x1c", "a", "Word", "é", "中", "１", "!!", "<|endoftext|>", "😀", "x" * 90]
    column = pa.array(["".join(random.Random(i).choices(pool, k=12)) for i in range(500)])
    own, other = ([ids.tolist() for _, ids, _ in e.encode(column)] for e in (vocabulary(tokenizer), library_encoder(tokenizer)))
    assert own == other


def test_packing_fills_sequences_without_gaps(docs, tokenizer):
    rows = packing.pack(packing.token_pieces(docs, tokenizer, size=64), size=64, max_pieces=3, max_attention=64**2).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64 and len(places) <= 3
    assert {r["length"] for r in rows if r["piece"] > 0} == {64}


def test_licenses(docs):
    found = by_id(licenses.scan_licenses(docs))
    assert tuple(found[11])[1:7] == (7, 2, 1, 5, "mit", "mit") and found[12]["labels"] == "gpl"
    assert (found[1]["n_words"], found[1]["n_base"], found[1]["labels"], found[1]["score"]) == (0, 0, "", 0.0)
    moved = docs.sparkSession.createDataFrame(
        [(1, "Redistribution and use in source and in binary forms, with or without modification, are permitted")], "doc_id int, text string"
    )
    assert by_id(licenses.scan_licenses(moved))[1]["labels"] == "bsd"


def test_repeated_and_shuffled_words_are_no_license(spark):
    parts = ["compliance with the license", "file except in", "may not use this"]
    rows = [(1, "use this file " * 3), (2, " ".join(parts)), (3, f"{'use this file ' * 9} you may not use this file, except in compliance with the License")]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")))
    assert [found[i]["labels"] for i in (1, 2, 3)] == ["", "", "apache"]
    assert found[1]["score"] < 0.3 and found[3]["score"] == 1


def test_quality_measures_equal_brute_force(docs, texts):
    found = by_id(quality.judge(docs, docs.select("doc_id").limit(0)))
    for i, text in texts.items():
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)} if len(words) < 500 else None
        assert (found[i]["n_words"], found[i]["word_chars"]) == (len(words), sum(map(len, words)))
        assert covered is None or found[i]["n_repeat_words"] == len(covered)
    assert found[13]["ratio"] == 0 and not found[2]["kept"]


@pytest.mark.parametrize("phrases_in_a_shard", [passages.SHARD_PHRASES, 0.001])
def test_passages_equal_brute_force(docs, texts, monkeypatch, phrases_in_a_shard):
    monkeypatch.setattr(passages, "SHARD_PHRASES", phrases_in_a_shard)
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = {}
    for i, words in split.items():
        for k in range(len(words) - 34):
            seen.setdefault(tuple(words[k : k + 35]), []).append((i, k))
    covered = {(i, k + j) for places in seen.values() if len(places) > 1 for i, k in places for j in range(35)}
    found = by_id(passages.without_passages(docs))
    for i, words in split.items():
        assert found[i]["kept_text"].encode() == b" ".join(w for k, w in enumerate(words) if (i, k) not in covered)
    assert found[9]["n_removed"] == 40 and found[9]["label"] == "clash" and found[9]["key"] == 0
    assert found[14]["n_removed"] == 70 and found[15]["n_removed"] >= 160


def test_near_groups(docs):
    found = by_id(similarity.near_groups(docs))
    assert {found[i]["component_id"] for i in (6, 7, 8)} == {6}
    assert [found[i]["component_id"] for i in (1, 2, 3, 4, 13)] == [1, 2, 3, 4, 13] and found[None]["component_id"] is None
    assert [found[i]["n_shingles"] for i in (1, 4)] == [0, 1]


def test_near_groups_equal_all_pairs(spark):
    rows = []
    for i in range(60):  # made-up texts in families of lightly edited copies, short ones included
        words = prose(i // 6, random.Random(i // 6).choice([9, 12, 20, 80])).split()
        if i % 6:
            words[random.Random(i).randrange(len(words))] = f"edit{i % 3}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 4]) for k in range(len(t.split()) - 3)} for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = similarity.near_groups(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group


def test_keys_are_shared_only_by_sets_of_similar_size(spark):
    # key 1: two sizes that fit and one far larger; key 2: a set that two tasks brought; key 3: sizes too far apart
    rows = [(1, 10, 90), (1, 11, 100), (1, 12, 500), (2, 13, 50), (2, 13, 50), (3, 14, 84), (3, 15, 100), (4, 16, 85), (4, 17, 100)]
    found = similarity.shared_keys(spark.createDataFrame(rows, "key bigint, set_id bigint, n int"), 85).collect()
    assert sorted((r["set_id"], r["sets"]) for r in found) == [(10, 2), (11, 2), (16, 2), (17, 2)]


def test_fingerprints(docs):
    found = fingerprints.compare_with_next(docs)
    rows = by_id(found)
    assert rows[6]["fingerprint"] == rows[7]["fingerprint"] and rows[6]["near_next"] < 0.5 < rows[7]["near_next"]
    assert rows[1]["n_chars"] == 0 and len(rows) == docs.count()
    near = {r["fingerprint"]: r["n_near"] for r in fingerprints.near_counts(found, found).collect()}
    raw = [int(r["fingerprint"], 16) for r in rows.values()]
    assert all(near[r["fingerprint"]] == sum((int(r["fingerprint"], 16) ^ x).bit_count() <= fingerprints.RADIUS for x in raw) for r in rows.values())


def test_search_in_a_large_group_compares_lists_not_rows(spark):
    rng, base = random.Random(5), random.Random(6).getrandbits(128)
    prints = [base ^ sum(1 << b for b in rng.sample(range(128), rng.randrange(16))) for _ in range(700)]
    rows = spark.createDataFrame([(f"{x:032x}",) for x in [*prints, *prints[:9]]], "fingerprint string")
    near = {int(r["fingerprint"], 16): r["n_near"] for r in fingerprints.near_counts(rows, rows.limit(300)).collect()}
    assert near and all(n == sum((x ^ y).bit_count() <= fingerprints.RADIUS for y in [*prints, *prints[:9]]) for x, n in near.items())
    same_key = spark.range(700).selectExpr("7L AS key", "id AS bits_0", "id AS bits_1", "1L AS copies")
    lists = fingerprints.in_blocks(same_key, "found").selectExpr("size(found) AS n").collect()
    assert sorted(r["n"] for r in lists) == [188, 256, 256]


@pytest.mark.parametrize("similarity", [0.8, 0.9])
def test_fingerprint_search_finds_edited_copies(similarity):
    pool, found = [f"w{i}" for i in range(3000)], []
    for seed in range(200):
        random.seed(seed)
        words = random.choices(pool, k=600)
        runs = lambda w: {tuple(w[k : k + 5]) for k in range(len(w) - 4)}
        edited = list(words)
        while True:
            more = list(edited)
            more[random.randrange(600)] = "edited"
            if len(runs(words) & runs(more)) < similarity * len(runs(words) | runs(more)):
                break
            edited = more
        a, b = fingerprints.fingerprints(pa.array([" ".join(words), " ".join(edited)]))
        found.append(int(np.unpackbits(a ^ b).sum()) <= fingerprints.RADIUS)
    assert np.mean(found) >= 0.95


def test_language_is_learned_and_uncertain_texts_are_rejected(spark):
    kinds = {"aa": "bako tulo rimo", "bb": "schex wurtz pflon"}  # made-up languages
    make = lambda kind, seed: " ".join(random.Random(seed).choices(kinds[kind].split(), k=12))
    model = language.train([make(k, i) for i in range(60) for k in kinds], [k for _ in range(60) for k in kinds])
    rows = [(1, make("aa", 900)), (2, make("bb", 901)), (3, None), (4, "12 34")]
    found = by_id(language.identify(spark.createDataFrame(rows, "doc_id int, text string"), model))
    assert [found[i]["lang_pred"] for i in range(1, 5)] == ["aa", "bb", "und", "und"] and not found[4]["accepted"]
    empty = language.identify(spark.createDataFrame(rows, "doc_id int, text string"), language.train([], []))
    assert {r["lang_pred"] for r in empty.collect()} == {"und"}


def test_training_a_language_model_gives_its_memory_back():
    # Random letters stand for texts.  A process of its own, as memory that others left free would hide the growth.
    code = """
import random
from pathlib import Path
from starloom.llm import language
resident = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * 4096
texts = ["".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz ", k=3000)) for i in range(3000)]
language.train(texts[:10], ["aa", "bb"] * 5, epochs=1)
before = resident()
language.train(texts, ["aa", "bb"] * 1500, epochs=1)
print((resident() - before) / sum(map(len, texts)))
"""
    found = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True, text=True, check=True)
    assert float(found.stdout) < 10  # bytes for each character of the texts


def test_toxicity_sees_through_disguises():
    # Made-up texts with a plain insult in the toxic ones.
    bad, good = [f"{prose(i, 30)} idiot {prose(i + 500, 9)}" for i in range(80)], [prose(i, 40) for i in range(100, 180)]
    lexicon = toxicity.learn(bad + good, [1] * 80 + [0] * 80)
    texts = pa.array(["you 1d1ot", "an іdiоt", "plain words", None, "", "idio", "t"])
    assert (lexicon.score(texts, lexicon.machine()) >= 0.5).tolist() == [True, True, False, False, False, False, False]


def test_pages():
    page = (
        '<html><title>T</title><body><header>Top</header><nav><a href="/">Home</a></nav><div class="ad">Buy now, buy here.</div>'
        "<article><h1>Head</h1><p><b>One &amp; two.<br>Three,\n four.<p>Five.</article>"
        '<div class="comments"><p>A long remark, by a reader, on all of this.</div><footer>&copy; x</footer>'
    )
    assert pages.main_text(page) == "Head One & two. Three, four. Five."
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<script>x</script>") == ""


def test_pages_keep_what_scores_high_at_any_depth():
    long = "<p>A long sentence, with commas, that says a good deal about the matter at hand; and then some more.</p>"
    intro, sections = f"<h1>Head</h1>{long}", f'<div class="section">{long * 3}</div>' * 3
    text = long[3:-4]
    assert pages.main_text(f'<body><div class="post">{intro}<div class="parts">{sections}</div></div></body>') == " ".join(["Head", *[text] * 10])
    offer = '<div class="xq7"><a href="/buy">Buy now</a> today</div>'  # an advert by no known name
    assert pages.main_text(f"<body><article>{intro}{offer}<ul><li>One</li><li>Two</li></ul>{long}</article></body>") == f"Head {text} One Two {text}"


def test_pages_keep_short_parts_of_an_article():
    text = "A long sentence, with commas, that says a good deal about the matter at hand; and then some more."
    body, sources = f'<div class="body">{f"<p>{text}</p>" * 9}</div>', '<section><h2>Sources</h2><ul><li><a href="/a">One</a></li></ul></section>'
    whole = " ".join(["Head", "Short.", *[text] * 9])
    assert pages.main_text(f"<body><article><h1>Head</h1><p>Short.</p>{body}{sources}</article></body>") == f"{whole} Sources One"
    assert pages.main_text(f'<body><p>Stray.</p><div class="post"><h1>Head</h1><p>Short.</p>{body}</div></body>') == whole


@pytest.mark.parametrize("tag", ["b", "div", "blockquote", "a", "ul"])
def test_deeply_nested_pages_take_linear_time(tag):
    def seconds(n: int) -> float:
        began = time.process_time()
        assert pages.main_text(f"<{tag}>word " * n).split() == ["word"] * n
        return time.process_time() - began

    seconds(1000)
    assert seconds(40_000) < 10 * max(0.05, seconds(10_000))


def test_packing_deals_equal_rows_to_all_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    pieces = spark.range(1000).selectExpr("CAST(NULL AS BIGINT) AS doc_id", "0 AS piece", "0L AS start", "300L AS length", "7L AS ids_crc32")
    rows = packing.pack(pieces).collect()
    assert len(rows) == 1000 and len({r["sequence_id"] >> 32 for r in rows}) == 10


def test_empty_tables(docs, tokenizer):
    none = docs.limit(0)
    for made in (
        tokens.encode_texts(none, tokenizer), packing.pack(packing.token_pieces(none, tokenizer)), licenses.scan_licenses(none),
        quality.judge(none, none.select("doc_id")), passages.without_passages(none), similarity.near_groups(none), fingerprints.compare_with_next(none),
    ):
        assert made.count() == 0


def test_pipeline_drops_a_copy_with_text_added(spark):
    import corpus_pipeline

    words = [f"w{i}" for i in range(1220)]
    docs = spark.createDataFrame([(1, " ".join(words[:1000])), (2, " ".join(words)), (3, " ".join(words[600:]))], "doc_id int, text string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {1, 3}


def test_pipeline_keeps_a_callers_columns(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    names = ["key", "spans", "lines", "kept", "n_words", "words", "row", "name", "own", "group_id"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *[f"concat('{n}', doc_id) AS {n}" for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        rows = kept.collect()
        assert kept.columns == docs.columns and rows
        assert all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)


def test_pipeline_tells_texts_with_one_id_apart(spark):
    import corpus_pipeline

    one, two = (" ".join(f"{w}{i}" for i in range(100)) for w in "ab")
    rows = [(1, one), (2, two), (2, one), (None, two), (None, None), (3, two), (1, one)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id int, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (None, None)], key=str)


def test_pipeline_keeps_document_columns(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
