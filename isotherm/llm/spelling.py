"""Groups spelling variants of words that differ by one letter.

A word's letters fall into a few groups; how many it has of each group is its
frequency vector. One inserted letter adds one to a count, one deleted letter takes
one away, a replaced letter does both. The words stand in a trie whose levels are
these counts. A word descends it with one surplus and one deficit to spend, and the
words at the leaves it reaches are compared letter by letter.

The upper levels of the trie are the key by which Spark spreads the words; each
task searches one branch. Each pair is found from its longer word, or among words
of the same length from the one whose surplus comes first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrow import bound_batches
from isotherm.llm.cells import meet
from isotherm.operators.joins import measured
from isotherm.session import cut_lineage

WORD = re.compile("[A-Za-zÀ-ÿ]+")
# Letters of text searched at once, and distinct words counted before they are handed on.
SLICE_LETTERS = 1_000_000
MAX_COUNTED = 200_000

GROUPS = 16
# Words that a branch of the trie holds on average; more words make the shuffle key longer.
BRANCH_WORDS = 2_000_000
MOST_LEVELS = 8
LARGEST_COUNT = 64
# Words that stand in one branch, and words that search it, at once.
BRANCH_ROWS = (100_000, 100_000)
# Words that descend the trie at once.
SEARCHED_WORDS = 5_000
# Pairs of words compared letter by letter at once, in letters.
COMPARED_LETTERS = 4_000_000

# What a searching word has spent: nothing, its surplus, both, or only its deficit (for shorter words).
NOTHING, SURPLUS, BOTH, DEFICIT = range(4)


def words_of(text: str, least_length: int) -> Iterator[list[str]]:
    """The words of a text in the order they stand, A to Z in lower case, slice by slice."""
    begin = 0
    while begin < len(text):
        end = begin + SLICE_LETTERS
        if end < len(text) and (word := WORD.match(text, end - 1)):
            end = word.end()
        found = WORD.findall(text[begin:end].encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))
        yield [word for word in found if len(word) >= least_length]
        begin = end


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for all words of at least ``least_length`` letters that occur ``least_count`` times or more.

    Words are runs of Latin letters. Only A to Z are lower-cased. NULL and empty
    texts have no words; repeated rows count as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for words in words_of(text.as_py() or "", least_length):
                    counts.update(words)
                    if len(counts) > MAX_COUNTED:
                        yield counted()
                        counts.clear()
        yield counted()

    bound_batches(docs.sparkSession)
    counts = docs.select(text_col).mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letters_of(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def frequency_vectors(letters: np.ndarray) -> np.ndarray:
    """How many letters of each group every word has."""
    return np.stack([(letters % GROUPS == group).sum(axis=1) for group in range(GROUPS)], axis=1)


def _moves(state: np.ndarray, shorter: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ways to the next level: the change in count, who may take it, and what is spent afterwards."""
    yield 0, np.ones(len(state), bool), state
    yield 1, (state == NOTHING) & ~shorter, np.full(len(state), SURPLUS)
    yield -1, np.where(shorter, state == NOTHING, state == SURPLUS), np.where(shorter, DEFICIT, BOTH)


def descend(
    vectors: np.ndarray, levels: range, searcher: np.ndarray, place: np.ndarray, state: np.ndarray, shorter: np.ndarray, step
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Takes all searching words down ``levels``, along every way that their budget allows.

    ``step(level, place, count)`` gives the place below each place for a count, negative where there is none.
    """
    for level in levels:
        reached = []
        for change, allowed, after in _moves(state, shorter):
            at = np.flatnonzero(allowed)
            below = step(level, place[at], vectors[searcher[at], level] + change)
            at, below = at[below >= 0], below[below >= 0]
            reached.append((searcher[at], below, after[at], shorter[at]))
        searcher, place, state, shorter = (np.concatenate(column) for column in zip(*reached, strict=True))
    return searcher, place, state, shorter


class Trie:
    """Words of one length, arranged by their counts on the levels below the shuffle key."""

    def __init__(self, vectors: np.ndarray, levels: range):
        place = np.zeros(len(vectors), np.int64)
        # A count one beyond the largest and one below zero lead nowhere, so no search needs to test for them.
        self.width = int(vectors.max(initial=0)) + 3
        self.below = {}
        for level in levels:
            keys, place = np.unique(place * self.width + vectors[:, level] + 1, return_inverse=True)
            self.below[level] = np.full((keys[-1] // self.width + 1) * self.width, -1, np.int32)
            self.below[level][keys] = np.arange(len(keys))
        # The words of a leaf stand next to each other.
        self.words = np.argsort(place, kind="stable")
        self.starts = np.searchsorted(place[self.words], np.arange(place.max(initial=-1) + 2))

    def step(self, level: int, place: np.ndarray, count: np.ndarray) -> np.ndarray:
        return self.below[level][place * self.width + np.minimum(count, self.width - 2) + 1]


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` become those of ``b`` by replacing one letter or, if longer, deleting one."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(a[:, :-1] == b, axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a[:, 1:] == b)[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= b.shape[1]


def near_pairs(words: list[str], searching: list[str], state: np.ndarray, levels: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``searching`` and in ``words`` of all pairs that are one letter apart.

    All words have one length, all searching words that length or one more.
    """
    standing = letters_of(words)
    trie = Trie(frequency_vectors(standing), levels)
    lengths = np.fromiter(map(len, searching), np.int64, len(searching))
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for chosen in np.array_split(same, -(-len(same) // SEARCHED_WORDS)):
            seekers = letters_of([searching[k] for k in chosen])
            for a, b in _matches(trie, standing, seekers, state[chosen], levels):
                yield chosen[a], b


def _matches(
    trie: Trie, standing: np.ndarray, seekers: np.ndarray, state: np.ndarray, levels: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shorter = np.full(len(seekers), seekers.shape[1] > standing.shape[1])
    start = np.arange(len(seekers)), np.zeros(len(seekers), np.int64), state, shorter
    searcher, leaf, state, shorter = descend(frequency_vectors(seekers), levels, *start, trie.step)
    # Whoever still has half of a budget to spend stands at words of another length.
    done = np.where(shorter, state == DEFICIT, state != SURPLUS)
    searcher, leaf, state = searcher[done], leaf[done], state[done]
    ends = np.cumsum(trie.starts[leaf + 1] - trie.starts[leaf])
    most = max(1, COMPARED_LETTERS // seekers.shape[1])
    for begin in range(0, ends[-1] if len(ends) else 0, most):
        # Pairs are numbered through; each block of numbers is turned into the pairs behind it.
        numbers = np.arange(begin, min(begin + most, ends[-1]))
        at = np.searchsorted(ends, numbers, side="right")
        a, b = searcher[at], trie.words[trie.starts[leaf[at] + 1] - (ends[at] - numbers)]
        near = one_letter_apart(seekers[a], standing[b])
        a, b, equal = a[near], b[near], state[at][near] == NOTHING
        # Words with equal vectors find each other from both sides; the one with the smaller letter counts.
        once = ~equal | (seekers[a].sum(axis=1) < standing[b].sum(axis=1))
        yield a[once], b[once]


def _near_words(branch_levels: int):
    """For the words of one branch and those searching it: how many are near each, and the commonest of these."""

    def compare(standing: pa.Table, searching: pa.Table) -> pa.Table:
        columns = [[], [], [], []]
        if standing.num_rows and searching.num_rows:
            words, seekers = (table.column("word").to_pylist() for table in (standing, searching))
            state = searching.column("state").to_numpy().astype(np.int64)
            pairs = list(near_pairs(words, seekers, state, range(branch_levels, GROUPS)))
            a, b = (np.concatenate([pair[k] for pair in pairs] or [np.zeros(0, np.int64)]) for k in (0, 1))
            n = np.concatenate([table.column("n").to_numpy() for table in (searching, standing)])
            every = np.array(seekers + words, dtype=object)
            owner, other = np.concatenate([a, b + len(seekers)]), np.concatenate([b + len(seekers), a])
            place = np.empty(len(every), np.int64)
            place[np.argsort(every, kind="stable")] = np.arange(len(every))
            order = np.lexsort((place[other], -n[other], owner))
            owners, first, counts = np.unique(owner[order], return_index=True, return_counts=True)
            best = other[order][first]
            columns = [every[owners], counts, every[best], n[best]]
        types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
        return pa.table(arrays, names=["word", "n_near", "form", "form_n"])

    return compare


def _branch_below(level: int, branch: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The number of the branch below for a count; counts beyond the largest that fits share a branch."""
    return np.where(count >= 0, branch * LARGEST_COUNT + np.minimum(count, LARGEST_COUNT - 1), -1)


def _searches(words: DataFrame, branch_levels: int) -> DataFrame:
    """Every word once per branch that it has to search, with what it has spent on the way there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            lengths = np.array([len(text) for text in texts])
            for length in np.unique(lengths):
                chosen = np.flatnonzero(lengths == length)
                vectors = frequency_vectors(letters_of([texts[k] for k in chosen]))
                searcher = np.tile(np.arange(len(chosen)), 2)
                shorter = np.repeat([False, True], len(chosen))
                start = searcher, np.zeros(len(searcher), np.int64), np.full(len(searcher), NOTHING), shorter
                searcher, branch, state, shorter = descend(vectors, range(branch_levels), *start, _branch_below)
                yield _posted(batch, chosen[searcher], length - shorter, branch, state)

    return words.mapInArrow(run, "word string, n long, length long, branch long, state long")


def _posted(batch: pa.RecordBatch, rows: np.ndarray, length, branch: np.ndarray, state: np.ndarray) -> pa.RecordBatch:
    chosen = batch.take(pa.array(rows))
    new = [pa.array(np.broadcast_to(column, len(rows)).astype(np.int64)) for column in (length, branch, state)]
    return pa.RecordBatch.from_arrays([*chosen.columns, *new], names=["word", "n", "length", "branch", "state"])


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual spelling of every word, found among the words that are one letter apart.

    ``words`` has ``word`` and ``n``, how often it occurs. A word's ``form`` is the most
    frequent near word (ties: the first in code-point order), if it occurs at least
    ``times`` as often; ``form_n`` is how often, ``n_near`` the number of near words.
    ``root`` is where forms lead in the end, the word itself if it has no form.

    Rows without a word or count are left out; counts of repeated words are added up.
    """
    bound_batches(words.sparkSession)
    counted = words.where("word != '' and n is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    counted = cut_lineage(counted)
    branches, levels = counted.count() / BRANCH_WORDS, 0
    # A level splits branches in about two.
    while 2**levels < branches and levels < MOST_LEVELS:
        levels += 1
    searching = _searches(counted, levels)
    # A word stands in the branch that it reaches without spending anything.
    standing = searching.where((F.col("state") == NOTHING) & (F.col("length") == F.length("word"))).drop("state")
    schema = "word string, n_near long, form string, form_n long"
    near = meet(standing, searching, ["length", "branch"], _near_words(levels), schema, ("word", "word"), BRANCH_ROWS)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    found = cut_lineage(
        counted.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.form")).alias("form"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = cut_lineage(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        # Every round doubles the number of forms that a root lies ahead.
        ahead = measured(roots.select(F.col("word").alias("root"), F.col("root").alias("next")))
        moved = roots.join(ahead, "root", "left")
        if moved.where("next is not null").isEmpty():
            break
        roots = cut_lineage(moved.select("word", F.coalesce("next", "root").alias("root")))
    return found.join(measured(roots), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
