"""Vector search, hard negatives and spelling variants against plain brute force on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.llm import spelling, vector_search
from isotherm.llm.hard_negatives import bit_planes, inner_products, mine_hard_negatives, subset_sums
from isotherm.llm.spelling import count_words, group_spellings
from isotherm.llm.vector_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, label int, query string, bucket string, ids string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((12, 24))
    return np.repeat(centres, 60, axis=0) + 0.6 * rng.standard_normal((720, 24))


@pytest.fixture(scope="module")
def rows(spark, vectors):
    """Vectors with copies, a repeated row, unusable rows and columns whose names the operators use themselves."""
    data = [(k, v.tolist(), k % 5) for k, v in enumerate(vectors)]
    data += [(1000 + k, vectors[0].tolist(), 1) for k in range(30)] + [data[3]]
    data += [(2000, None, 1), (2001, [float("nan")] * 24, 1), (2002, [None] * 24, 1), (2003, [1.0, 2.0], 2), (None, [1.0] * 24, 2)]
    return spark.createDataFrame([(*row, "x", "x", "x") for row in data], SCHEMA)


def exact_neighbours(vectors, query, k, copies=30):
    ids = np.array([*range(len(vectors)), *range(1000, 1000 + copies)])
    every = np.vstack([vectors, np.repeat(vectors[:1], copies, axis=0)])
    apart = np.sqrt(((every - every[ids == query][0]) ** 2).sum(axis=1))
    order = np.lexsort((ids, apart))
    return [(int(ids[i]), pytest.approx(apart[i])) for i in order if ids[i] != query][:k]


def test_neighbours_are_found_in_many_small_buckets(spark, rows, vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 30)
    monkeypatch.setattr(vector_search, "GROUP_ROWS", (20, 3))
    got = nearest_neighbours(rows.where("vec_id % 20 = 0"), rows, k=10).collect()
    found = {}
    for row in sorted(got, key=lambda row: row.rank):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    queries = [*range(0, 720, 20), 1000, 1020]
    assert sorted(found) == queries and {len(own) for own in found.values()} == {10}
    # All equal vectors are found, nearest first, ties by smaller id and without the query's own row.
    assert found[1000][:9] == [(0, 0.0), *((k, 0.0) for k in range(1001, 1009))]
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in exact_neighbours(vectors, q, 10)}) for q in queries)
    assert hits >= 0.9 * 10 * len(queries)


def test_small_tables_are_searched_whole(spark, rows, vectors):
    few = rows.where("vec_id < 8")
    got = nearest_neighbours(few.where("vec_id = 5"), few).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == exact_neighbours(vectors[:8], 5, 7, copies=0)
    assert [r.rank for r in got] == list(range(1, 8))
    assert nearest_neighbours(rows.limit(0), rows).count() == nearest_neighbours(few, rows.limit(0)).count() == 0


def test_lonely_queries_are_compared_with_everything(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 30)
    far = spark.createDataFrame([(5000, [1e6] * 24)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(far, rows, k=3)
    assert [r.rank for r in got.orderBy("rank").collect()] == [1, 2, 3]


def test_bit_planes_give_exact_inner_products():
    rng = np.random.default_rng(2)
    rows, anchors = (rng.integers(-(2**bits), 2**bits, (n, 16)) for n, bits in ((50, 9), (7, 27)))
    rows[0], rows[1] = 0, -1
    assert np.array_equal(inner_products(subset_sums(anchors), bit_planes(rows)), rows @ anchors.T)
    wide = anchors * 1000
    assert np.array_equal(inner_products(subset_sums(wide), bit_planes(rows)), rows @ wide.T)


def test_hard_negatives_match_brute_force(spark, rows, vectors):
    got = sorted(tuple(row) for row in mine_hard_negatives(rows.where("vec_id % 30 = 0"), rows).collect())
    ids = np.array([*range(720), *range(1000, 1030), 2003])
    labels = np.array([*(k % 5 for k in range(720)), *[1] * 30, 2])
    short = np.zeros(24)
    short[:2] = 1, 2
    whole = np.floor(256 * np.vstack([vectors, np.repeat(vectors[:1], 30, axis=0), short])).astype(int)
    wanted = []
    for anchor in np.flatnonzero(ids % 30 == 0):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        same = [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]
        for positive in same:
            score = scores[positive]
            hard = [i for i in order if labels[i] != labels[anchor] and 50 * score <= 100 * scores[i] <= 95 * score]
            wanted += [(ids[anchor], ids[positive], k + 1, ids[i], score, scores[i]) for k, i in enumerate(hard[:3])]
    assert got == sorted(tuple(map(int, row)) for row in wanted)
    assert mine_hard_negatives(rows.limit(0), rows).count() == mine_hard_negatives(rows, rows.limit(0)).count() == 0


def near_words(a: str, words: list[str]) -> list[str]:
    def shortened(word: str) -> set[str]:
        return {word[:k] + word[k + 1 :] for k in range(len(word))}

    def near(b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return a in shortened(b) or b in shortened(a)

    return [b for b in words if near(b)]


@pytest.mark.parametrize("levels", [0, 3])
def test_spellings_match_brute_force(spark, monkeypatch, levels):
    rng = np.random.default_rng(4)
    # Made-up words over few letters, so that many are near each other and share their letter counts.
    words = {"".join(rng.choice(list("abqréz"), rng.integers(3, 7))) for _ in range(250)} | {"z" * 300, "z" * 299, "ⱥⱥⱥ", "ⱥⱥⱦ"}
    counts = {word: int(10 ** rng.uniform(0, 4)) for word in sorted(words)}
    if levels:
        monkeypatch.setattr(spelling, "BRANCH_WORDS", len(words) / 2**levels)
        monkeypatch.setattr(spelling, "BRANCH_ROWS", (20, 30))
        monkeypatch.setattr(spelling, "SEARCHED_WORDS", 7)
        monkeypatch.setattr(spelling, "COMPARED_LETTERS", 50)
    data = [(word, n - n // 2) for word, n in counts.items()] + [(word, n // 2) for word, n in counts.items()]
    data += [(None, 3), ("", 4), ("abz", None)]
    got = {row.word: tuple(row) for row in group_spellings(spark.createDataFrame(data, "word string, n long")).collect()}
    near = {word: near_words(word, list(words)) for word in words}
    forms = {}
    for word in words:
        if near[word]:
            best = min(near[word], key=lambda other: (-counts[other], other))
            if counts[best] >= 10 * counts[word]:
                forms[word] = best
    assert forms
    for word in words:
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        assert got.pop(word) == (word, form, root, counts[word], len(near[word]), counts.get(form))
    assert not got


def test_words_are_counted_over_slices(spark, monkeypatch):
    text = "The ÉColes écoles naïve-looking the_the x1y Thousand " * 3
    rows = spark.createDataFrame([(text,), (None,), ("",), ("thousand",)], "text string")
    monkeypatch.setattr(spelling, "SLICE_LETTERS", 5)
    monkeypatch.setattr(spelling, "MAX_COUNTED", 2)
    got = {row.word: row.n for row in count_words(rows, least_length=5).collect()}
    assert got == {"Écoles": 3, "écoles": 3, "naïve": 3, "looking": 3, "thousand": 4}
    assert count_words(rows.where(F.lit(False))).count() == group_spellings(count_words(rows.limit(0))).count() == 0
