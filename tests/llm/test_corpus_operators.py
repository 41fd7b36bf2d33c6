"""The corpus operators on small made-up texts, against plain Python or exact round trips."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from isotherm.llm.components import connected_components
from isotherm.llm import near_duplicates
from isotherm.llm.decontamination import is_contaminated, mark_passages, remove_passages
from isotherm.llm.embedding_links import link_embeddings
from isotherm.llm.language import identify_language, learn_profiles
from isotherm.llm.language_model import score_documents
from isotherm.llm.mixing import fit_budget, mix_sources, take_copies
from isotherm.llm.near_duplicates import group_near_duplicates
from isotherm.llm.private_data import find_private_data, format_spans, learn_patterns
from isotherm.llm.queries import byte_level_tokenizer
from isotherm.llm.token_counts import count_tokens
from isotherm.llm.token_files import read_token_files, write_token_files
from isotherm.llm.urls import Rule, filter_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string"
PROSE = " ".join(f"word{k}" for k in range(60))
# Made up for the test: NULLs, white space of all kinds, repeated rows, a special string, one endless word.
ROWS = [
    (1, None, None, None, "x"),
    (2, "", "en", "a", "x"),
    (3, "  two  blanks \n \n and\tmore ", "en", "a", "x"),
    (4, "a<|endoftext|>b, don't 12345 漢字 ꟕ \x1c!", "en", "b", None),
    (5, PROSE, "en", "b", "x"),
    (5, PROSE, "en", "b", "x"),
    (6, PROSE.upper() + "\n", "de", None, "x"),
    (7, "z" * 30_000, None, "c", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_level_tokenizer())


def test_token_counts_equal_the_library(docs, library):
    got = count_tokens(docs, byte_level_tokenizer(), max_tokens=100)
    assert set(got.columns) == {*docs.columns, "n_bytes", "over_limit"}
    for row in got.collect():
        text = row.text or ""
        wanted = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (wanted, len(text.encode()), wanted > 100)
    assert count_tokens(docs.limit(0), byte_level_tokenizer()).count() == 0


def test_token_files_round_trip(spark, docs, library, scratch_dir):
    write_token_files(docs, f"{scratch_dir}/files", byte_level_tokenizer(), end_id=2)
    got = sorted(read_token_files(spark, f"{scratch_dir}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(row[0] for row in ROWS)
    texts, start = {row[0]: row[1] or "" for row in ROWS}, 0
    for row in got:
        ids = [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    one = read_token_files(spark, f"{scratch_dir}/files", doc_ids=[4]).collect()
    assert one == [row for row in got if row.doc_id == 4]
    write_token_files(docs.limit(0), f"{scratch_dir}/none", byte_level_tokenizer(), end_id=2)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_budget_is_met_exactly_where_lengths_allow():
    sizes, counts = np.array([3, 7, 50_000]), np.array([5, 4, 10])
    taken = fit_budget(sizes, counts, 200_017)
    assert (taken <= counts).all() and (taken * sizes).sum() == 200_017
    assert fit_budget(np.array([1000]), np.array([3]), 1400).tolist() == [1]


def test_mix_meets_targets_and_repeats(spark, docs):
    many = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")).alias("text"),
        F.element_at(F.array(*map(F.lit, "aaaabc")), (F.col("id") % 6 + 1).cast("int")).alias("source"),
    )
    mixed = mix_sources(many)
    rows = mixed.collect()
    assert sorted(rows) == sorted(mix_sources(many.repartition(7)).collect())
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert all(0 <= r.copies <= 3 and r.taken == r.size * r.copies for r in rows)
    assert take_copies(mixed).count() == sum(r.copies for r in rows)
    assert mix_sources(docs).count() == len(ROWS) and mix_sources(docs.limit(0)).count() == 0


def test_urls_follow_rules_then_aliases(spark):
    canonical = '<link rel="canonical" href="http://bad.net/x">'
    pages = spark.createDataFrame(
        [
            (1, "http://bad.net/x", None),
            (2, "https://alias.com/a?q=1", canonical),
            (3, "http://WWW.alias.com/a/#top", ""),
            (4, "http://free.com/", '<meta http-equiv="refresh" content="0; url=http://good.net/ok/1">'),
            (5, "http://good.net/ok/1", canonical.replace("bad.net/x", "free.com")),
            (6, None, canonical),
            (7, "no scheme", None),
            (8, "http://other.com?x", "<link"),
        ],
        "page_id long, url string, html string",
    )
    rules = [Rule("block", "net", "/"), Rule("allow", "good.net", "/ok/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert got == {
        1: ("bad.net", "/x", "net/", "block"),
        2: ("alias.com", "/a", None, "block"),
        3: ("www.alias.com", "/a/", None, "block"),
        4: ("free.com", "/", None, "allow"),
        5: ("good.net", "/ok/1", "good.net/ok/", "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("other.com", "", None, "allow"),
    }


def test_components_of_chains_and_loops(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(30)] + [(50, 51), (51, 50), (9, 9), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == {**dict.fromkeys(range(31), 0), 50: 50, 51: 50}


def test_near_duplicates_match_brute_force(spark, docs):
    rng = np.random.default_rng(5)
    base = [f"t{k}" for k in range(200)]
    texts = [None, "", "one two", "ONE  two"]
    for edits in [0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 8, 12, 20]:
        words = list(base)
        for place in rng.choice(200, edits, replace=False):
            words[place] = f"e{rng.integers(1_000_000)}"
        texts.append(" ".join(words))
    got = group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    wanted = {k: (len(s), component[k], component[k] == k) for k, s in enumerate(sets)}
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == wanted
    assert group_near_duplicates(docs).count() == len(ROWS) and group_near_duplicates(docs.limit(0)).count() == 0


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 64))
    vectors = np.repeat(centres, 8, axis=0) + 0.15 * rng.standard_normal((160, 64))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(200, rows[3][1]), (201, [0.0] * 64), (202, None), (203, [float("nan")] * 64), (204, [None] * 64), (205, [1.0, 2.0])]
    got = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = np.vstack([vectors, vectors[3]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    ids = [*range(160), 200]
    assert [got[i].n_links for i in ids] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(201, 206))


def test_languages_are_told_apart_on_unseen_texts(spark):
    words = {"en": "the and that with from have this", "de": "der und nicht ein ist auch mit sich"}
    rng = np.random.default_rng(1)
    texts = [(k, " ".join(rng.choice(words[lang].split(), 20)), lang) for k, lang in enumerate(["en", "de"] * 40)]
    data = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    profiles = learn_profiles(data.where("doc_id < 60"))
    assert identify_language(data.where("doc_id >= 60"), profiles).where("lang != lang_pred").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_language(odd, profiles).collect()} == {("und", 0.0)}
    assert identify_language(odd, profiles.limit(0)).count() == 3


def test_passages_are_found_and_cut(spark, docs):
    item = [f"q{k}" for k in range(15)]
    items = spark.createDataFrame([(10, " ".join(item)), (9, "Short item!"), (8, None), (7, "?!")], "item_id long, text string")
    rows = [
        (1, "a " * 10 + " ".join(item[:13])),
        (2, "a " * 300 + "(" + ", ".join(item[1:14]).upper() + ") end"),
        (3, " ".join(item[:12])),
        (4, "here a short-item is"),
        (5, None),
    ]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    got = {
        r.doc_id: (r.n_words, [tuple(s) for s in r.hit_spans], r.hit_items, r.bad)
        for r in mark_passages(texts, items).withColumn("bad", is_contaminated()).collect()
    }
    assert got == {
        1: (23, [(10, 23)], ["10"], True),
        2: (314, [(300, 313)], ["10"], False),
        3: (12, [], [], False),
        4: (5, [(2, 4)], ["9"], True),
        5: (0, [], [], False),
    }
    kept = {r.doc_id: r.text for r in remove_passages(texts, items).collect()}
    assert kept == {2: "a " * 300 + "() end", 3: rows[2][1], 5: None}
    assert mark_passages(docs, items.limit(0)).count() == len(ROWS)


def test_scores_prefer_what_the_corpus_says_often(spark, docs):
    texts = [(k, "the cat sat on the mat") for k in range(5)] + [(9, "mat the on sat cat the"), (10, None), (11, "")]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[0].score > got[9].score and got[0].n_words == 6
    assert got[10].score is None and got[11].n_words == 0
    assert score_documents(docs.limit(0)).count() == 0


def test_scores_match_plain_counts_without_the_scored_place(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{int(k)}" for k in rng.zipf(1.4, 40)) for _ in range(30)] + ["single", "w1", "a a a a"]
    split = [text.split() for text in texts]
    words = Counter(word for text in split for word in text)
    pairs = Counter(pair for text in split for pair in pairwise(text))
    others = words.total() - 1
    wanted = []
    for text in split:
        scores = [(words[text[0]] - 1 or 0.5) / others]
        for pair in pairwise(text):
            first, second = pair
            seen = pairs[pair] > 1
            scores.append((pairs[pair] - 1) / (words[first] - 1) if seen else 0.4 * (words[second] - 1 or 0.5) / others)
        wanted.append(np.log(scores).mean())
    got = score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert np.allclose([row.score for row in got], wanted)


def test_private_data_by_format_and_by_context(spark):
    # All addresses and numbers are made up for the test.
    assert format_spans("x@y@mail.org 1.2.3.999 1.2.3.4 n 4111 1111-11111111 +1 (555) 010-9999 (") == [
        (2, 0, 12),
        (23, 1, 30),
        (33, 2, 51),
        (52, 3, 69),
    ]
    assert format_spans("a" * 200_000 + "1" * 200_000 + "@" * 1000) == []
    texts = [(k, f"write mailto: user{k}@mail.org today") for k in range(8)] + [(20, "or mailto: user77(at)mail.org now"), (21, None)]
    data = spark.createDataFrame(texts, "doc_id long, text string")
    patterns = learn_patterns(data)
    assert patterns == {"mailto:": 0}
    found = {r.doc_id: r for r in find_private_data(data, patterns).collect()}
    assert [tuple(s) for s in found[20].learnt_spans] == [("email", 11, 29)] and found[20].format_spans == []
    assert len(found[0].format_spans) == 1 and found[0].learnt_spans == [] and found[21].format_spans == []


def test_secrets_are_found_where_texts_announce_them(spark):
    # All secrets are made up for the test.
    digits = "0123456789abcdef" * 2
    texts = [(k, f'use token = "{digits[k:]}{digits[:k]}" here') for k in range(8)]
    texts += [(20, "password=hunter22 or token='s3cr3t-word'."), (21, f"sum{21} {digits} of a file"), (22, "")]
    data = spark.createDataFrame(texts, "doc_id long, text string")
    patterns = learn_patterns(data)
    assert patterns == {"token=": 4}
    found = {r.doc_id: [tuple(s) for s in r.learnt_spans] for r in find_private_data(data, patterns).collect()}
    assert found[0] == [("secret", 13, 45)] and found[20] == [("secret", 28, 39)] and found[21] == found[22] == []
    as_table = spark.createDataFrame([("token=", 4)], "pattern string, announced int")
    assert {r.doc_id: [tuple(s) for s in r.learnt_spans] for r in find_private_data(data, as_table).collect()} == found


def test_near_duplicates_in_families_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FAMILY_BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    rng = np.random.default_rng(9)
    texts = []
    for topic in range(3):
        base = [f"t{topic}x{k}" for k in range(150)]
        for _ in range(25):
            words = list(base)
            for place in rng.choice(150, rng.integers(0, 7), replace=False):
                words[place] = f"e{rng.integers(1_000_000)}"
            texts.append(" ".join(words))
    sets = [{tuple(words[k : k + 5]) for k in range(146)} for words in map(str.split, texts)]
    component = list(range(len(texts)))
    for _ in range(8):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 85 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(component))


def test_queries_need_the_tokenizer_folder():
    assert os.path.exists(byte_level_tokenizer())
