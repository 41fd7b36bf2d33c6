"""Whole results from texts that are worked on in parts, and from repeated or missing document ids."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from isotherm.llm import language, language_model, near_duplicates, private_data, token_files
from isotherm.llm.queries import byte_level_tokenizer


def test_sliced_texts_count_like_whole_ones(monkeypatch):
    text = "der Hund läuft 12 mal, und die Katze schläft " * 20
    codes, counts = language.ngram_counts(text)
    monkeypatch.setattr(language, "SLICE_LETTERS", 50)
    sliced_codes, sliced_counts = language.ngram_counts(text)
    assert np.array_equal(codes, sliced_codes)
    assert np.array_equal(counts, sliced_counts)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(60))
    other = " ".join(f"other{k}" for k in range(60))
    rows = [(1, text), (2, text), (3, other), (3, other), (4, None), (None, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(str(row.doc_id) for row in kept.collect()) == ["1", "3", "4", "None", "None"]


def test_four_fifths_alike_is_a_copy(spark):
    words = [f"word{k}" for k in range(400)]
    # Each changed word changes five of 396 shingles: 8 changes leave 356 of 436 in common, 11 leave 341 of 451.
    close, far = list(words), list(words)
    for k in range(8):
        close[20 + 40 * k] = f"close{k}"
    for k in range(11):
        far[15 + 30 * k] = f"far{k}"
    rows = [(k, " ".join(text)) for k, text in enumerate([words, close, far])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == [0, 2]


def test_required_matches_follow_the_similarity():
    wanted = {80: (86, 371), 85: (94, 400)}
    for percent, (matches, sketch_matches) in wanted.items():
        assert near_duplicates.least_matches(percent) == matches
        sketch = near_duplicates.SKETCH_COORDINATES, near_duplicates.SKETCH_MISSED
        assert near_duplicates.least_matches(percent, *sketch) == sketch_matches


def test_texts_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, "漢字", None), (3, "12 + 3!", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2]


@pytest.mark.parametrize("share", [1_000_000, 20])
def test_rare_words_keep_their_own_counts(spark, monkeypatch, share):
    # With a share of 20, most words and pairs are looked up by a join instead of where the text is read.
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", share)
    monkeypatch.setattr(language_model, "COMMON_SHARE", share)
    texts = ["the " * 210_000, "the rare pair", "a rare pair of words", "a word of the rare", "never seen", "rare"]
    got = language_model.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    split = [text.split() for text in texts]
    words = Counter(word for text in split for word in text)
    pairs = Counter(pair for text in split for pair in zip(text, text[1:]))
    # Every place is scored by the counts without it; a word that stands nowhere else counts half.
    share_of = {word: (n - 1 or 0.5) / (words.total() - 1) for word, n in words.items()}
    scores = {}
    for k, text in enumerate(split):
        logs = [math.log(share_of[text[0]])]
        for first, second in zip(text, text[1:]):
            n = pairs[first, second]
            logs.append(math.log((n - 1) / (words[first] - 1) if n > 1 else 0.4 * share_of[second]))
        scores[k] = (len(text), pytest.approx(sum(logs) / len(text)))
    assert {row.doc_id: (row.n_words, row.score) for row in got.collect()} == scores


def test_patterns_are_trusted_at_any_size(spark, monkeypatch):
    # All addresses and numbers are made up for the test.
    rows = [(k, f"write mailto: user{k}@mail.org today") for k in range(5)]
    rows += [(k, "or mailto: user77(at)mail.org and mailto: user77(at)mail.org now") for k in (20, 20, 21)] + [(22, None)]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    others = spark.range(100, 120_100).select(F.col("id").alias("doc_id"), F.concat(F.lit("part number-"), "id").alias("text"))
    patterns = private_data.learn_patterns(data.union(others))
    assert patterns == {"mailto:": 0}
    wanted = private_data.find_private_data(data, patterns)
    monkeypatch.setattr(private_data, "MAX_SHARED_PATTERNS", 0)
    stored = private_data.learn_patterns(data)
    assert [tuple(row) for row in stored.collect()] == [("mailto:", 0)]
    got = private_data.find_private_data(data, stored)
    assert got.schema.names == wanted.schema.names
    assert sorted(map(str, got.collect())) == sorted(map(str, wanted.collect()))
    assert wanted.where(F.size("learnt_spans") == 2).count() == 3


def test_token_dictionary_learns_from_all_parts_of_texts(spark):
    with open(byte_level_tokenizer(), encoding="utf-8") as file:
        encoder = token_files.encoder_of(file.read())
    beginning = "same " * token_files.DICTIONARY_CHARS

    def dictionary(ending: str) -> bytes:
        docs = spark.createDataFrame([(k, beginning + ending * 20_000) for k in range(8)], "doc_id long, text string")
        return token_files.shared_dictionary(docs, encoder, "doc_id", "text", end_id=2)

    assert dictionary("river ") != dictionary("mountain ")


def test_pieces_in_use_stay_remembered(monkeypatch):
    with open(byte_level_tokenizer(), encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read())
    text = "Two words,\nthen marks!!! and (more) of them...\n\nEnd's end<|endoftext|> größer?! x|> 12% a_b __ Ω.\n"
    wanted = np.array([*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2], encoder.dtype).tobytes()
    assert encoder.encode(text, end_id=2) == wanted
    monkeypatch.setattr(token_files, "MAX_REMEMBERED", 5)
    encoder.forget_if_full()
    # What the next batch has again is not worked out again.
    monkeypatch.setattr(encoder, "_learn", lambda keys: [].pop() if keys else None)
    assert encoder.encode(text, end_id=2) == wanted


def test_many_texts_encode_like_single_ones(monkeypatch):
    with open(byte_level_tokenizer(), encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read())
    texts = ["one two,\nthree.", "one two, three.", None, "", " one", "one\n", "one  two", "one \ntwo", "one\ttwo", "one\r\ntwo"]
    texts += ["one\u00a0two", "one\u2003two", "one\x1ctwo", "\rone", "größer Ω<|endoftext|> x", "one", "\n", "one\x00 two"]
    wanted = [np.array([*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2], encoder.dtype).tobytes() for text in texts]
    assert list(encoder.encode_all(pa.array(texts), end_id=2)) == wanted
    monkeypatch.setattr(token_files, "SLICE_BYTES", 20)
    assert list(encoder.encode_all(pa.array(texts), end_id=2)) == wanted
    monkeypatch.undo()
    # A piece is looked up once, however many texts have it.
    looked_up = []
    monkeypatch.setattr(encoder, "_of_keys", lambda keys: looked_up.extend(keys) or [b""] * len(keys))
    assert len(list(encoder.encode_all(pa.array(["so one two one two"] * 50), end_id=2))) == 50
    assert sorted(looked_up) == [" so", "one", "two"]


def test_packing_lets_go_of_pieces():
    with open(byte_level_tokenizer(), encoding="utf-8") as file:
        token_files.encoder_of(file.read())
    assert list(token_files.blocks(iter([]), "")) == []
    assert token_files.encoder_of.cache_info().currsize == 0


def test_counting_pairs_takes_little_memory():
    words = np.random.default_rng(1).integers(1, 1 << 62, 100_000, dtype=np.uint64)
    tracemalloc.start()
    try:
        first, second, counts = language_model._added_up([words[:60_000], words[60_000:], words[:1]])
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # An array of all words and pairs takes 16 bytes a word; no more than nine are held at once.
    assert most < 9 * 16 * len(words)
    assert len(first) == len(words) + len(words) - 2 and counts.sum() == len(words) + 1 + len(words) - 2
    assert not np.any((first == words[59_999]) & (second == words[60_000]))


def test_counting_repeated_pairs_takes_less_memory():
    words = np.random.default_rng(1).integers(1, 300, 100_000, dtype=np.uint64)
    tracemalloc.start()
    try:
        first, second, counts = language_model._added_up([words, words[:1]])
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # Less than four arrays of all words and pairs.
    assert most < 4 * 16 * len(words)
    wanted = Counter(zip(words.tolist(), words[1:].tolist())) + Counter((word, 0) for word in [*words.tolist(), int(words[0])])
    assert dict(zip(zip(first.tolist(), second.tolist()), counts.tolist())) == wanted
    assert [len(c) for c in language_model._added_up([words[:1]])] == [1, 1, 1]
