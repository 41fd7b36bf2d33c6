"""Removal of test-set passages from training text with a generalised suffix automaton.

The automaton holds every run of words of the test items. Training words stream
through it; at each word it knows the longest run ending there that some item
also has. Runs that fill a whole window are contamination.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.llm.arrow import with_batch_columns
from isotherm.llm.carry import bring_back, set_aside
from isotherm.session import cut_lineage

# ASCII letters in lower case, digits and all non-ASCII letters make words; every other ASCII byte separates them.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Test items are held in tasks in blocks of about this many bytes of text; larger test sets take more passes.
ITEM_BLOCK_BYTES = 1_000_000
# Bytes of a text that are split into words at once.
TEXT_SLICE_BYTES = 4_000_000


def word_slices(text: str) -> Iterator[list[bytes]]:
    """The words of a text, slice by slice."""
    data = text.encode().translate(WORD_BYTES)
    begin = 0
    while begin < len(data):
        end = data.find(b" ", begin + TEXT_SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield data[begin:end].split()
        begin = end


class PassageAutomaton:
    """Every word run of the test items, with the items that own each window."""

    def __init__(self, items: Sequence[tuple[str, str]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.vocabulary: dict[bytes, int] = {}
        sequences = []
        for item_id, text in items:
            words = [word for part in word_slices(text) for word in part]
            if words:
                ids = [self.vocabulary.setdefault(word, len(self.vocabulary)) for word in words]
                sequences.append((item_id, ids))
                state = 0
                for word in ids:
                    state = self._extend(state, word)
        self.shortest = min((min(window, len(ids)) for _, ids in sequences), default=0)
        # Windows by the state that ends them: full windows, and whole items that are shorter than a window.
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for item_id, ids in sequences:
            state = matched = 0
            for word in ids:
                state, matched = self.step(state, matched, word)
                if matched >= window:
                    self.windows.setdefault(self.window_state(state), set()).add(item_id)
            if len(ids) < window:
                self.short.setdefault(state, []).append((len(ids), item_id))
        self.below = self._nearest_short()

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        new = self._state({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        return new

    def _state(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _clone(self, last: int, word: int, known: int) -> int:
        copy = self._state(dict(self.next[known]), self.length[last] + 1)
        self.link[copy] = self.link[known]
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _nearest_short(self) -> list[int]:
        """For each state, the nearest state on its suffix path (itself included) that ends a short item, or -1."""
        below = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            below[state] = state if state in self.short else below[self.link[state]]
        return below

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """The state and the length of the longest item run that ends with ``word``."""
        while word not in self.next[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            matched = self.length[state]
        return self.next[state][word], matched + 1

    def window_state(self, state: int) -> int:
        """The state of the last full window of a run that ends in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, text: str) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Words of ``text``, the word spans inside windows that occur in it, and the items that own them."""
        n_words = 0
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        carried = np.zeros(0, dtype=np.int64)
        if not self.shortest:
            return sum(map(len, word_slices(text))), spans, found
        for words in word_slices(text):
            ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), dtype=np.int64, count=len(words))
            ids = np.concatenate([carried, ids])
            first = n_words - len(carried)
            n_words += len(words)
            # Only stretches made of item words, as long as the shortest window, can match.
            gaps = np.flatnonzero(ids < 0)
            begins = np.concatenate([[0], gaps + 1])
            ends = np.concatenate([gaps, [len(ids)]])
            carried = ids[begins[-1] :]
            for k in np.flatnonzero(ends[:-1] - begins[:-1] >= self.shortest):
                self._match(ids[begins[k] : ends[k]].tolist(), first + int(begins[k]), spans, found)
        if len(carried) >= self.shortest:
            self._match(carried.tolist(), n_words - len(carried), spans, found)
        return n_words, merged_spans(spans), found

    def _match(self, ids: list[int], first: int, spans: list[tuple[int, int]], found: set[str]) -> None:
        state = matched = 0
        for end, word in enumerate(ids, first + 1):
            state, matched = self.step(state, matched, word)
            if matched >= self.window:
                found |= self.windows[self.window_state(state)]
                add_span(spans, end - matched, end)
            short = self.below[state]
            while short >= 0:
                for length, item_id in self.short[short]:
                    if length <= matched:
                        found.add(item_id)
                        add_span(spans, end - length, end)
                short = self.below[self.link[short]]


def add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    if spans and spans[-1][0] <= start <= spans[-1][1]:
        spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
    else:
        spans.append((start, end))


def merged_spans(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        add_span(merged, start, end)
    return merged


def without_words(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """``text`` with each span of words cut out, from its first letter to its last."""
    kept, at = [], 0
    todo = iter(spans)
    start, end = next(todo)
    for number, word in enumerate(WORD.finditer(text)):
        if number == start:
            kept.append(text[at : word.start()])
        if number == end - 1:
            at = word.end()
            start, end = next(todo, (-1, -1))
            if start < 0:
                break
    return "".join(kept) + text[at:]


SPAN_TYPE = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
SPAN_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", SPAN_TYPE),
    T.StructField("hit_items", T.ArrayType(T.StringType())),
]


def mark_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    cut: bool = False,
) -> DataFrame:
    """``docs`` with the passages that they share with test items.

    Adds ``n_words``, ``hit_spans`` (word positions, end exclusive) and ``hit_items``
    (ids as strings, sorted). A window is ``window`` consecutive words of an item; an
    item with fewer words is one window. NULL texts have no words, and items without
    words match nothing. Existing columns with these names are replaced. With ``cut``,
    the passages are also cut out of the texts, in the same pass.
    """
    items = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    items = items.where("id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / ITEM_BLOCK_BYTES))
    marked = docs.drop(*(field.name for field in FIELDS)).withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in FIELDS}
    )
    for block in range(blocks):
        if block:
            marked = cut_lineage(marked)
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        marked = _mark_block(marked, [tuple(row) for row in chosen], window, text_col, cut and block + 1 == blocks)
    return marked


def _mark_block(marked: DataFrame, items: list[tuple[str, str]], window: int, text_col: str, cut: bool) -> DataFrame:
    shared = marked.sparkSession.sparkContext.broadcast(items)

    def start():
        automaton = PassageAutomaton(shared.value, window)

        def compute(texts: pa.Array, earlier_spans: pa.Array, earlier_items: pa.Array) -> list[pa.Array]:
            counts, spans, owners, left = [], [], [], []
            for text, old_spans, old_items in zip(texts, earlier_spans, earlier_items, strict=True):
                n_words, new_spans, found = automaton.scan(text.as_py() or "")
                if old_items.as_py():
                    found |= set(old_items.as_py())
                    new_spans = merged_spans([*new_spans, *((s["start"], s["end"]) for s in old_spans.as_py())])
                counts.append(n_words)
                spans.append([{"start": a, "end": b} for a, b in new_spans])
                owners.append(sorted(found))
                if cut:
                    left.append(without_words(text.as_py(), new_spans) if new_spans else text.as_py())
            marks = [pa.array(counts, pa.int64()), pa.array(spans, SPAN_ARROW), pa.array(owners, pa.list_(pa.string()))]
            return [*marks, pa.array(left, pa.string())] if cut else marks

        return compute

    fields = [*FIELDS, T.StructField(text_col, T.StringType())] if cut else FIELDS
    return with_batch_columns(marked, [text_col, "hit_spans", "hit_items"], fields, start)


def hit_words() -> F.Column:
    """Words inside the marked spans."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def is_contaminated(least_share: int = 20) -> F.Column:
    """Whether at least one in ``least_share`` words lies in a marked span."""
    return (hit_words() > 0) & (hit_words() * least_share >= F.col("n_words"))


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 13, text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated documents, and without the shared passages in the others.

    A document goes when at least a twentieth of its words lie in test windows. A
    smaller passage is cut out of its text and the rest of the document stays.
    Documents that share no window keep their text unchanged; columns stay as they are.
    """
    marked = mark_passages(set_aside(docs, [text_col]), items, window, text_col, cut=True)
    return bring_back(marked.where(~is_contaminated()), docs, [text_col])
