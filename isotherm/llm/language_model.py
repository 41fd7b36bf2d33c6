"""Scores of documents under a word-pair language model with stupid backoff.

Each word of a text is scored by what all documents say apart from that one place:
a pair of words that also stands elsewhere scores its count over its first word's
count, each without the place itself. A pair that stands nowhere else backs off: its
second word's share of all other words, times a fixed factor. A word that stands
nowhere else counts as half a word. Every word and pair is counted, and one seen
once needs no row in the model, since nothing is left of it. The model is a table
keyed by 64-bit hashes; documents are scored by joining their words and word pairs
to it and summing. Only its most frequent rows, never more than a fixed number,
are looked up where the text is read: they are most of what texts ask for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrow import bound_batches
from isotherm.llm.shingles import MIX, SHIFT, WordHashes
from isotherm.session import cut_lineage

BACKOFF = 0.4
# Words and pairs that are one in this many words or more, and so no more than this many of each, are
# looked up where the text is read.
FREQUENT_SHARE = 1_000_000
# Words that are one in this many or more begin and end too many pairs for one task.
COMMON_SHARE = 100_000
# Without the place that is scored, nothing is left of what is seen fewer times.
LEAST_COUNT = 2
# What a word counts that stands nowhere else.
UNSEEN = 0.5
# Words and pairs gathered by a task before it adds up equal ones, and rows that it passes on at once.
GATHERED = 4_000_000
PASSED_ON = 200_000


def _grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second words: each word alone, with 0 as its second, and then each pair of neighbours."""
    return np.concatenate([words, words[:-1]]), np.concatenate([np.zeros_like(words), words[1:]])


def _keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each word or pair."""
    mixed = first * MIX
    mixed ^= mixed >> SHIFT
    mixed ^= second
    mixed *= MIX
    mixed ^= mixed >> SHIFT
    return mixed.view(np.int64)


def _added_up(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, second words and counts of the distinct words and pairs of non-empty texts.

    Texts lie end to end, and pairs that would run from one into the next are left out.
    """
    words = np.concatenate(texts)
    last = np.cumsum([len(text) for text in texts]) - 1
    # Pairs of places in a sorted list of words fit into one number each, which is sorted without further arrays.
    known, places = np.unique(words, return_inverse=True)
    del words
    word_counts = np.bincount(places)
    pairs = places[:-1] * len(known)
    pairs += places[1:]
    del places
    pairs = np.delete(pairs, last[:-1])
    pairs.sort()
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.concatenate([word_counts, np.diff(starts, append=len(pairs))])
    pairs = pairs[starts]
    del starts
    # Pairs with one first word follow each other, which halves what compressed shuffle files hold of it.
    first = np.concatenate([known, known[pairs // len(known)]])
    pairs %= len(known)
    return first, np.concatenate([np.zeros_like(known), known[pairs]]), counts


def _counted(docs: DataFrame) -> DataFrame:
    """``first``, ``second`` and ``n`` of all words and pairs, added up within each task before anything moves.

    The row with 0 for both has the number of all words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        gathered: list[np.ndarray] = []
        size = n_words = 0

        def totals() -> Iterator[pa.RecordBatch]:
            names = ["first", "second", "n"]
            yield pa.RecordBatch.from_arrays([pa.array([value], pa.int64()) for value in (0, 0, n_words)], names=names)
            columns = [column.view(np.int64) for column in _added_up(gathered)]
            for at in range(0, len(columns[0]), PASSED_ON):
                yield pa.RecordBatch.from_arrays([pa.array(column[at : at + PASSED_ON]) for column in columns], names=names)

        for batch in batches:
            for text in batch.column(0):
                words = hashes.of_text(text.as_py())
                if not len(words):
                    continue
                gathered.append(words)
                n_words += len(words)
                size += 2 * len(words)
                if size >= GATHERED:
                    yield from totals()
                    gathered, size, n_words = [], 0, 0
        if gathered:
            yield from totals()

    counted = docs.where("text is not null").select("text").mapInArrow(run, "first long, second long, n long")
    return counted.groupBy("first", "second").agg(F.sum("n").alias("n"))


def _with_log(pairs: DataFrame, side: str, words: DataFrame, common: int) -> DataFrame:
    """``pairs`` with ``log_<side>``, the logarithm of how often that word of theirs stands elsewhere.

    Words seen ``common`` times or more are broadcast. Their pairs are spread by their own hash over the
    join with the other words, so that no task gets all pairs of one word.
    """
    logs = words.select(F.col("first").alias("word"), F.ln(F.col("n") - 1).alias("log"), "n")
    near = logs.where(F.col("n") >= common).select(F.col("word").alias("near_word"), F.col("log").alias("near"))
    far = logs.where(F.col("n") < common).select(F.col("word").alias("far_word"), F.col("log").alias("far"))
    joined = pairs.join(F.broadcast(near), F.col(side) == F.col("near_word"), "left")
    asked = F.when(F.col("near").isNull(), F.col(side)).otherwise(F.xxhash64("first", "second"))
    joined = joined.withColumn("asked", asked).join(far, F.col("asked") == F.col("far_word"), "left")
    return joined.select(*pairs.columns, F.coalesce("near", "far").alias(f"log_{side}"))


def _model(counts: DataFrame, total: int) -> DataFrame:
    """``key``, ``n`` and ``value`` of words and pairs seen ``LEAST_COUNT`` times or more.

    A word's value is what its score gains over a word that stands nowhere else, a
    pair's value what it gains over backing off.
    """
    words = counts.where("second = 0 and first != 0")
    common = max(LEAST_COUNT, -(-total // COMMON_SHARE))
    pairs = _with_log(_with_log(counts.where("second != 0"), "first", words, common), "second", words, common)
    gain = F.ln(F.col("n") - 1) - F.col("log_first") - F.col("log_second") + float(np.log(max(total - 1, 1)) - np.log(BACKOFF))
    valued = words.withColumn("value", F.ln((F.col("n") - 1) / UNSEEN)).union(pairs.select("first", "second", "n", gain.alias("value")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(k).to_numpy().view(np.uint64) for k in range(2))
            yield pa.RecordBatch.from_arrays([pa.array(_keys(first, second)), *batch.columns[2:]], names=["key", "n", "value"])

    return cut_lineage(valued.mapInArrow(run, "key long, n long, value double"))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``score``: the mean natural logarithm of the word scores.

    Words are split at ASCII white space, ASCII letters in lower case. Texts that are NULL or have no words have 0
    words and a NULL score. Rows that share an id are scored as one document.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    bound_batches(spark)
    is_total = (F.col("first") == 0) & (F.col("second") == 0)
    counts = cut_lineage(_counted(docs).where((F.col("n") >= LEAST_COUNT) | is_total))
    total = counts.where(is_total).agg(F.sum("n")).first()[0] or 0
    model = _model(counts, total)
    often = max(LEAST_COUNT, -(-total // FREQUENT_SHARE))
    frequent = model.where(F.col("n") >= often).select("key", "value").orderBy("key").toPandas()
    near = spark.sparkContext.broadcast((frequent["key"].to_numpy(np.int64), frequent["value"].to_numpy(np.float64)))
    log_unseen, log_backoff = float(np.log(UNSEEN / max(total - 1, 1))), float(np.log(BACKOFF))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's sum as far as it is known here, and the words and pairs that the model must still be asked for."""
        known, values = near.value
        hashes = WordHashes()
        n_texts = 0
        for batch in batches:
            ids = batch.column("doc_id")
            rows: list[tuple[np.ndarray, np.ndarray]] = []
            own: list[tuple[int, int, float]] = []
            size = 0

            def passed_on() -> Iterator[pa.RecordBatch]:
                # Rows with a sum carry a text's own words and ask for nothing; their keys only spread them.
                places, n_words, sums = zip(*own, strict=True)
                asked, times = (np.concatenate(side) for side in zip(*rows, strict=True))
                owners = np.repeat(np.array(places), [len(keys) for keys, _ in rows])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(np.concatenate([places, owners]))),
                        pa.array(np.concatenate([n_texts - np.arange(len(own)), asked])),
                        pa.array(np.concatenate([n_words, times])),
                        pa.concat_arrays([pa.array(sums, pa.float64()), pa.nulls(len(asked), pa.float64())]),
                    ],
                    names=["doc_id", "key", "times", "own"],
                )

            for place, text in enumerate(batch.column("text")):
                n_texts += 1
                words = hashes.of_text(text.as_py() or "")
                asked, times = np.unique(_keys(*_grams(words)), return_counts=True)
                base = log_backoff * max(0, len(words) - 1) + log_unseen * len(words)
                if len(known):
                    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                    here = known[at] == asked
                    base += float((values[at] * times)[here].sum())
                    asked, times = asked[~here], times[~here]
                rows.append((asked, times))
                own.append((place, len(words), base))
                size += len(asked)
                if size >= PASSED_ON:
                    yield from passed_on()
                    rows, own, size = [], [], 0
            if own:
                yield from passed_on()

    asked = docs.mapInArrow(run, "doc_id long, key long, times long, own double")
    rare = model.where(F.col("n") < often).select("key", "value")
    is_own = F.col("own").isNotNull()
    scored = asked.join(rare, "key", "left").select(
        "doc_id",
        F.when(is_own, F.col("times")).otherwise(0).alias("words"),
        F.when(is_own, F.col("own")).otherwise(F.coalesce(F.col("times") * F.col("value"), F.lit(0.0))).alias("part"),
    )
    summed = scored.groupBy("doc_id").agg(F.sum("words").alias("n_words"), F.sum("part").alias("total"))
    return summed.select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("score"))
