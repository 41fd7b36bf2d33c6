"""Language identification by rank-order profiles of letter n-grams.

A language is known by its most frequent n-grams in order. A document is given
the language whose order its own n-grams are least out of place in.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.llm.arrow import with_batch_columns
from isotherm.operators.joins import inline_map

UNKNOWN = "und"
# N-grams in a profile, and labelled documents of each language that profiles are learnt from, about.
PROFILE_SIZE = 300
TRAINING_DOCS_PER_LANGUAGE = 5_000
BLANK = 32
LETTER_BITS = 21
# Letters whose n-grams are counted at once; counting takes about 100 bytes for each.
SLICE_LETTERS = 250_000


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Each code point's own number if it is a letter, a blank otherwise."""
    return np.fromiter((c if chr(c).isalpha() else BLANK for c in range(0x110000)), dtype=np.int64, count=0x110000)


def _slices(text: str) -> Iterator[str]:
    """``text`` in parts of bounded length, cut at blanks where there are any."""
    begin = 0
    while begin < len(text):
        end = begin + SLICE_LETTERS
        if end < len(text):
            blank = text.rfind(" ", begin + 1, end)
            end = blank if blank > 0 else end
        yield text[begin:end]
        begin = end


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the runs of one to three letters in the words of ``text``, padded with blanks."""
    codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for part in _slices(text):
        letters = letter_table()[np.frombuffer(f" {part.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        blank = letters == BLANK
        keep = np.ones(len(letters), dtype=bool)
        keep[1:] = ~(blank[1:] & blank[:-1])
        letters, blank = letters[keep], blank[keep]
        pairs = (letters[:-1] << LETTER_BITS) | letters[1:]
        triples = (pairs[:-1] << LETTER_BITS) | letters[2:]
        found = np.concatenate([letters[~blank], pairs, triples[~blank[1:-1]]]) if not blank.all() else letters[:0]
        new_codes, new_counts = np.unique(found, return_counts=True)
        if not len(codes):
            codes, counts = new_codes, new_counts
        else:
            codes, places = np.unique(np.concatenate([codes, new_codes]), return_inverse=True)
            counts = np.bincount(places, weights=np.concatenate([counts, new_counts])).astype(np.int64)
    return codes, counts


def learn_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The most frequent n-grams of each language: ``lang``, ``place`` (from 0) and ``code``.

    Learnt from about ``TRAINING_DOCS_PER_LANGUAGE`` labelled documents of each
    language, chosen by a hash of their ids. Rows without a text or a language are ignored.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    steps = usable.groupBy(lang_col).agg(
        F.greatest(F.lit(1), F.floor(F.count("*") / TRAINING_DOCS_PER_LANGUAGE)).cast("long").alias("step")
    )
    step = inline_map(steps, lang_col, "step")
    if step is None:
        raise ValueError(f"column {lang_col} holds too many values to be languages")
    chosen = usable.where(F.pmod(F.xxhash64(id_col), step[F.col(lang_col)]) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[int, int]] = {}
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                codes, counts = ngram_counts(text)
                total = totals.setdefault(lang, {})
                for code, n in zip(codes.tolist(), counts.tolist(), strict=True):
                    total[code] = total.get(code, 0) + n
        for lang, total in totals.items():
            columns = [[lang] * len(total), list(total), list(total.values())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "code", "n"])

    counted = chosen.select(lang_col, text_col).mapInArrow(count, "lang string, code long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    return (
        counted.groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(order) - 1)
        .where(F.col("place") < PROFILE_SIZE)
        .select("lang", "place", "code")
    )


class ProfileMatcher:
    """Out-of-place distances between a document's n-grams and every language's."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        self.languages = sorted({lang for lang, _, _ in rows})
        self.codes = np.unique(np.array([code for _, _, code in rows], dtype=np.int64))
        self.places = np.full((len(self.codes), len(self.languages)), -1, dtype=np.int64)
        column = {lang: k for k, lang in enumerate(self.languages)}
        for lang, place, code in rows:
            self.places[np.searchsorted(self.codes, code), column[lang]] = place

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (nothing in common) to 1 (the same order)."""
        codes, counts = ngram_counts(text) if text else (np.zeros(0, np.int64), None)
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        top = codes[np.lexsort((codes, -counts))[:PROFILE_SIZE]]
        at = np.minimum(np.searchsorted(self.codes, top), len(self.codes) - 1)
        known = np.where((self.codes[at] == top)[:, None], self.places[at], -1)
        away = np.where(known < 0, PROFILE_SIZE, np.abs(known - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return self.languages[best], 1.0 - float(away[best]) / (PROFILE_SIZE * len(top))


def identify_language(docs: DataFrame, profiles: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), predicted from whole texts alone.

    Texts that are NULL or have no letter are ``und`` with score 0, and so is every
    text when there are no profiles. Ties go to the first language by name.
    """
    rows = [tuple(row) for row in profiles.select("lang", "place", "code").collect()]
    shared = docs.sparkSession.sparkContext.broadcast(rows)

    def start():
        matcher = ProfileMatcher(shared.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [matcher.predict(text.as_py()) for text in texts]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

        return compute

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return with_batch_columns(docs, [text_col], fields, start)


def mark_letters(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``has_letters``: whether the text has any letter at all. NULL texts have none."""

    def start():
        return lambda texts: [pa.array([any(map(str.isalpha, text.as_py() or "")) for text in texts], pa.bool_())]

    return with_batch_columns(docs, [text_col], [T.StructField("has_letters", T.BooleanType())], start)


def is_held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept out of training: one fold by the CRC-32 of its id; rows without an id are."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(True))
