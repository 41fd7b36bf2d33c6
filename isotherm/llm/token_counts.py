"""Token counts of whole texts by rank-synchronous merging of ragged symbol arrays.

The symbols of many pre-tokens lie end to end in one array. In each step every
pre-token applies the merge of lowest rank that it still has, all at once, until
none is left; the surviving symbols are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from isotherm.llm.arrow import with_batch_columns
from isotherm.llm.pieces import LAST_SURE_LETTER, byte_letters, piece_of, plain_word, split_keys

# The published pre-token pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
NO_MERGE = np.iinfo(np.int32).max
# Characters of text whose pieces are held at once, symbols merged at once, and piece counts remembered by a task.
SLICE_CHARS = 4_000_000
MERGE_SYMBOLS = 2_000_000
MAX_REMEMBERED = 1_000_000


class MergeTable:
    """The merges of a byte-level BPE tokenizer file as sorted arrays."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("token counts need a byte-level BPE tokenizer file")
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = max(vocab.values()) + 1
        self.byte_ids = np.array([vocab[letter] for letter in byte_letters()], dtype=np.int64)
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[order]
        self.ranks = np.arange(len(merges), dtype=np.int32)[order]
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        special = [token["content"] for token in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.splitter = Tokenizer.from_str(tokenizer_json).pre_tokenizer

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_MERGE for pairs that never merge."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_MERGE)

    def count(self, pre_tokens: Sequence[bytes]) -> np.ndarray:
        """Tokens of each (non-empty) pre-token."""
        counts = np.zeros(len(pre_tokens), dtype=np.int64)
        lengths = np.fromiter(map(len, pre_tokens), dtype=np.int64, count=len(pre_tokens))
        first = 0
        ends = np.cumsum(lengths)
        while first < len(pre_tokens):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + MERGE_SYMBOLS, side="right")))
            counts[first:last] = self._merge(b"".join(pre_tokens[first:last]), lengths[first:last])
            first = last
        return counts

    def _merge(self, joined: bytes, lengths: np.ndarray) -> np.ndarray:
        symbols = self.byte_ids[np.frombuffer(joined, dtype=np.uint8)]
        counts = lengths.copy()
        owners = np.arange(len(lengths))
        ends = np.zeros(len(symbols), dtype=bool)
        ends[np.cumsum(lengths) - 1] = True
        ranks = np.full(len(symbols), NO_MERGE, dtype=np.int32)
        inner = np.flatnonzero(~ends)
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(owners):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            active = lowest != NO_MERGE
            if not active.all():
                counts[owners[~active]] = lengths[~active]
                keep = np.repeat(active, lengths)
                symbols, ends, ranks = symbols[keep], ends[keep], ranks[keep]
                owners, lengths, lowest = owners[active], lengths[active], lowest[active]
                if not len(owners):
                    break
            sequence = np.repeat(np.arange(len(owners)), lengths)
            hits = np.flatnonzero(ranks == lowest[sequence])
            # A run such as "aaa" hits at neighbouring places; from its left end, only every other one can merge.
            new_run = np.ones(len(hits), dtype=bool)
            new_run[1:] = np.diff(hits) != 1
            places = np.arange(len(hits))
            hits = hits[(places - np.maximum.accumulate(np.where(new_run, places, 0))) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            ends[hits] = ends[hits + 1]
            lengths = lengths - np.bincount(sequence[hits], minlength=len(owners))
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            changed = np.zeros(len(symbols), dtype=bool)
            changed[hits] = True
            symbols, ends, ranks, changed = symbols[keep], ends[keep], ranks[keep], changed[keep]
            changed[:-1] |= changed[1:]
            ranks[changed & ends] = NO_MERGE
            again = np.flatnonzero(changed & ~ends)
            ranks[again] = self.rank(symbols[again], symbols[again + 1])
        return counts

    def pre_tokens(self, text: str) -> list[bytes]:
        if max(text) <= LAST_SURE_LETTER:
            return [match.encode() for match in PRE_TOKEN.findall(text)]
        return [text[start:end].encode() for _, (start, end) in self.splitter.pre_tokenize_str(text)]

    def count_pieces(self, pieces: Sequence[str]) -> list[int]:
        """Tokens of each piece; a special string inside a piece is one token."""
        counts = np.zeros(len(pieces), dtype=np.int64)
        owners: list[int] = []
        pre_tokens: list[bytes] = []
        for number, piece in enumerate(pieces):
            parts = [piece]
            if self.special and self.special.search(piece):
                parts = self.special.split(piece)
                counts[number] += len(parts) - 1
            for part in parts:
                if part:
                    found = self.pre_tokens(part)
                    pre_tokens += found
                    owners += [number] * len(found)
        np.add.at(counts, owners, self.count(pre_tokens))
        return counts.tolist()


class TokenCounter:
    """Counts the tokens of texts, remembering pieces that it has met."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.known: dict[str, int] = {}

    def count(self, texts: Sequence[str | None]) -> list[int]:
        totals: list[int] = []
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append(split_keys(text) if text else [])
            size += len(text or "")
            if size >= SLICE_CHARS:
                totals += self._settle(waiting)
                waiting, size = [], 0
        return totals + self._settle(waiting)

    def _settle(self, waiting: list[list[str]]) -> list[int]:
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        new = set().union(*waiting).difference(self.known)
        words = {word for word in map(plain_word, new) if word}
        if words := list(words.difference(self.known)):
            self.known.update(zip(words, self.table.count([b" " + word.encode() for word in words]).tolist(), strict=True))
        rest = []
        for key in new.difference(words):
            word = plain_word(key)
            if word:
                self.known[key] = self.known[word] + (len(key) - len(word))
            else:
                rest.append(key)
        self.known.update(zip(rest, self.table.count_pieces([piece_of(key) for key in rest]), strict=True))
        return [sum(map(self.known.__getitem__, keys)) for keys in waiting]


@lru_cache(maxsize=1)
def counter_of(tokenizer_json: str) -> TokenCounter:
    """The counter of a tokenizer file, kept by a Python worker from task to task."""
    return TokenCounter(MergeTable(tokenizer_json))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text", max_tokens: int = 512
) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``max_tokens``).

    Counts equal those of the tokenizer file without begin, end or added special
    tokens; special strings that occur in a text count as one token. A NULL or
    empty text has 0 bytes and 0 tokens. Existing columns with these names are
    replaced; all rows and other columns stay, repeated rows included.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counter = counter_of(shared.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            return [pa.array(counter.count(texts.to_pylist()), pa.int64())]

        return compute

    counted = with_batch_columns(docs, [text_col], [T.StructField("n_tokens", T.LongType())], start)
    return counted.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"),
            "over_limit": F.col("n_tokens") > max_tokens,
        }
    )
