"""Token-id files: one zstandard frame per document, a shared dictionary, and an offset index.

A stored set of token files is a folder with two tables. ``dictionary`` holds one
row: the compression dictionary, its hash, and the width of a serialized id.
``blocks`` holds runs of consecutive documents in ascending id order: the frames
of a run end to end, where each frame ends, and how many ids it holds. A reader
that wants one short document decompresses that document's frame alone.
"""

from __future__ import annotations

import hashlib
import math
import os
import string
import zlib
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from isotherm.llm.arrow import with_batch_columns
from isotherm.llm.pieces import LAST_SURE_LETTER, byte_letters, is_even, piece_of, split_even, split_keys

# The dictionary is trained on at most about this many documents, and this many characters of each.
DICTIONARY_DOCS = 1_000
DICTIONARY_CHARS = 8_000
DICTIONARY_BYTES = 64 * 1024
# A block ends when its frames reach this size.
BLOCK_BYTES = 2 * 1024 * 1024
COMPRESSION_LEVEL = 3
MAX_REMEMBERED = 200_000
ENCODE_BATCH = 100
# Bytes of texts whose pieces are looked up together.
SLICE_BYTES = 4_000_000
# Marks that can end a word, and runs of them that are remembered.
END_MARKS = string.punctuation.replace("'", "")
MAX_MARKS = 10_000

BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("start_in_shard", T.LongType()),
        T.StructField("block_tokens", T.LongType()),
        T.StructField("first_doc", T.LongType()),
        T.StructField("last_doc", T.LongType()),
        T.StructField("dictionary_hash", T.StringType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("token_counts", T.ArrayType(T.LongType())),
        T.StructField("frame_ends", T.ArrayType(T.LongType())),
        T.StructField("frames", T.BinaryType()),
    ]
)


class TextEncoder:
    """Serialized token ids of texts, remembering pieces that it has met."""

    def __init__(self, tokenizer_json: str):
        # Spark runs a task per core already, so the library keeps to one thread.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = dict(enumerate(byte_letters()))
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.model = self.tokenizer.model
        # Marks after a word are one pre-token, unless they could be part of a special string.
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.end_marks = "".join(mark for mark in END_MARKS if mark not in special)
        self.marks: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, text: str | None, end_id: int) -> bytes:
        """The ids of ``text`` and ``end_id`` after them; NULL counts as empty."""
        return b"".join(self._of_keys(split_keys(text) if text else [])) + self._end(end_id)

    def encode_all(self, texts: pa.Array, end_id: int) -> Iterator[bytes]:
        """What ``encode`` gives for each text, looking up each distinct piece of many texts once."""
        texts = texts.cast(pa.large_string())
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(texts):
            done = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
            some = texts[begin:end]
            even = is_even(some)
            joined = iter(self._joined(some.filter(even)))
            for text, is_joined in zip(some, even.to_pylist(), strict=True):
                yield next(joined).as_py() + self._end(end_id) if is_joined else self.encode(text.as_py(), end_id)
            begin = end

    def _joined(self, texts: pa.Array) -> pa.Array:
        """Serialized ids of even texts."""
        keys, places, offsets = split_even(texts)
        serialized = pa.array(self._of_keys(keys), pa.large_binary()).take(places)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, serialized), pa.scalar(b"", serialized.type))

    def _end(self, end_id: int) -> bytes:
        return end_id.to_bytes(self.dtype.itemsize, "little")

    def _of_keys(self, keys: list[str]) -> list[bytes]:
        """Serialized ids of each piece."""
        found = list(map(self.known.get, keys))
        if unknown := [at for at, ids in enumerate(found) if ids is None]:
            new = {keys[at] for at in unknown}
            if self.earlier:
                again = {key: self.earlier[key] for key in new if key in self.earlier}
                self.known.update(again)
                new.difference_update(again)
            self._learn(new)
            for at in unknown:
                found[at] = self.known[keys[at]]
        return found

    def _learn(self, keys: Iterable[str]) -> None:
        words, marked, unmarked, rest = {}, [], [], []
        blank = self.letters[32]
        for key in keys:
            word = key.rstrip(self.end_marks)
            # A line end is a pre-token of its own, and the word after it has no blank.
            line_end = word[:1] == "\n"
            letters = word[1:] if line_end else word
            if not letters.isalpha() or not letters.isascii() and max(letters) > LAST_SURE_LETTER:
                rest.append(key)
                continue
            if word != key:
                marked.append(key)
                unmarked.append(word)
                if word in self.known:
                    continue
                if word in self.earlier:
                    self.known[word] = self.earlier[word]
                    continue
            if not letters.isascii():
                letters = self._byte_letters(letters)
            words[word] = letters if line_end else blank + letters
        self._remember(words, map(self._token_ids, words.values()))
        for word in words:
            if word[0] == "\n":
                self.known[word] = self._mark("\n") + self.known[word]
        for key, word in zip(marked, unmarked, strict=True):
            self.known[key] = self.known[word] + self._mark(key[len(word) :])
        for at in range(0, len(rest), ENCODE_BATCH):
            some = rest[at : at + ENCODE_BATCH]
            found = self.tokenizer.encode_batch_fast([piece_of(key) for key in some], add_special_tokens=False)
            self._remember(some, (encoding.ids for encoding in found))

    def _mark(self, text: str) -> bytes:
        """Serialized ids of a line end or a run of marks, of which there are few."""
        if text not in self.marks:
            if len(self.marks) > MAX_MARKS:
                self.marks.clear()
            self.marks[text] = np.array(self._token_ids(self._byte_letters(text)), self.dtype).tobytes()
        return self.marks[text]

    def _remember(self, keys: Collection[str], tokens: Iterable[list[int]]) -> None:
        """Serializes the ids of all keys at once, which costs less than one array for each."""
        ids: list[int] = []
        ends = []
        for some in tokens:
            ids += some
            ends.append(len(ids) * self.dtype.itemsize)
        serialized = np.array(ids, self.dtype).tobytes()
        self.known.update((key, serialized[begin:end]) for key, begin, end in zip(keys, [0, *ends], ends, strict=False))

    def _byte_letters(self, text: str) -> str:
        """``text`` as the tokenizer's vocabulary writes its bytes."""
        return text.encode().decode("latin-1").translate(self.letters)

    def _token_ids(self, letters: str) -> list[int]:
        """Ids of a text that is one pre-token, straight from the tokenizer's model."""
        return [token.id for token in self.model.tokenize(letters)]

    def forget_if_full(self) -> None:
        """Called between batches: once this many pieces are new or used again, all others are forgotten."""
        if len(self.known) > MAX_REMEMBERED:
            self.earlier, self.known = self.known, {}


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept by a Python worker from task to task."""
    return TextEncoder(tokenizer_json)


def trained_dictionary(samples: Sequence[bytes]) -> bytes:
    """A zstandard dictionary for serialized ids; plain sample content where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, list(samples), k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def shared_dictionary(docs: DataFrame, encoder: TextEncoder, id_col: str, text_col: str, end_id: int) -> bytes:
    """The dictionary trained on one slice from a hash-chosen place of each of a hash-chosen sample of documents.

    It only affects how small the files are, never what they hold.
    """
    step = max(1, docs.count() // DICTIONARY_DOCS)
    chosen = docs.where(F.pmod(F.xxhash64(id_col), F.lit(step)) == 0).limit(2 * DICTIONARY_DOCS)
    places = F.greatest(F.lit(1), F.length(text_col) - DICTIONARY_CHARS + 1)
    begin = (F.pmod(F.xxhash64(id_col, F.lit("place")), places) + 1).cast("int")
    rows = chosen.select(F.substring(F.col(text_col), begin, F.lit(DICTIONARY_CHARS))).collect()
    return trained_dictionary(sorted(encoder.encode(row[0], end_id) for row in rows))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text and store its ids under ``path`` in ascending id order.

    Each document is its ids without special tokens, then ``end_id``. A NULL or
    empty text is stored as ``end_id`` alone. Repeated rows are stored as often as
    they occur; rows that share an id lie next to each other, ordered by their ids'
    bytes; rows without an id come first. Documents move between executors once,
    compressed, to the shard that holds their range of ids.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    encoder = encoder_of(tokenizer_json)
    width = encoder.dtype.itemsize
    content = shared_dictionary(docs, encoder, "doc_id", "text", end_id)
    dictionary_hash = hashlib.sha256(content).hexdigest()
    spark.createDataFrame(
        [(dictionary_hash, width, bytearray(content))], "dictionary_hash string, id_width int, content binary"
    ).coalesce(1).write.parquet(f"{path}/dictionary")

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [k / shards for k in range(1, shards)], 0.1 / shards)
    bounds = np.unique(np.array(cuts, dtype=np.float64))
    shared = spark.sparkContext.broadcast((tokenizer_json, content, bounds))

    def start():
        tokenizer, dictionary, edges = shared.value
        texts_encoder = encoder_of(tokenizer)
        prepared = zstandard.ZstdCompressionDict(dictionary)
        prepared.precompute_compress(level=COMPRESSION_LEVEL)
        packer = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, dict_data=prepared)

        def compute(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
            frames, counts = [], []
            texts_encoder.forget_if_full()
            for serialized in texts_encoder.encode_all(texts, end_id):
                counts.append(len(serialized) // width)
                frames.append(packer.compress(serialized))
            numbers = ids.cast(pa.float64(), safe=False).fill_null(-math.inf).to_numpy(zero_copy_only=False)
            places = np.searchsorted(edges, numbers, side="right").astype(np.int32)
            return [pa.array(places), pa.array(counts, pa.int64()), pa.array(frames, pa.binary())]

        return compute

    fields = [
        T.StructField("shard", T.IntegerType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("frame", T.BinaryType()),
    ]
    encoded = with_batch_columns(docs, ["doc_id", "text"], fields, start).drop("text")
    ordered = encoded.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "doc_id", "n_tokens", "frame")
    ordered.mapInArrow(lambda batches: blocks(batches, dictionary_hash), BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def blocks(batches: Iterator[pa.RecordBatch], dictionary_hash: str) -> Iterator[pa.RecordBatch]:
    """Packs the ordered frames of a task into blocks; a block never crosses a shard."""
    shard, start, size = None, 0, 0
    ids: list[int | None] = []
    counts: list[int] = []
    frames: list[bytes] = []
    # All texts are encoded by now, so this worker needs no pieces for them any more.
    encoder_of.cache_clear()

    def packed() -> pa.RecordBatch:
        known = [i for i in ids if i is not None]
        row = {
            "shard": shard,
            "start_in_shard": start,
            "block_tokens": sum(counts),
            "first_doc": min(known, default=None),
            "last_doc": max(known, default=None),
            "dictionary_hash": dictionary_hash,
            "doc_ids": ids,
            "token_counts": counts,
            "frame_ends": np.cumsum([len(frame) for frame in frames]).tolist(),
            "frames": b"".join(frames),
        }
        return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

    for batch in batches:
        for doc_id, place, n_tokens, frame in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "shard", "n_tokens", "frame")), strict=True):
            if frames and (place != shard or size >= BLOCK_BYTES):
                yield packed()
                start = start + sum(counts) if place == shard else 0
                ids, counts, frames, size = [], [], [], 0
            shard = place
            ids.append(doc_id)
            counts.append(n_tokens)
            frames.append(frame)
            size += len(frame)
    if frames:
        yield packed()


BLOCK_ARROW = pa.schema(
    [
        ("shard", pa.int32()),
        ("start_in_shard", pa.int64()),
        ("block_tokens", pa.int64()),
        ("first_doc", pa.int64()),
        ("last_doc", pa.int64()),
        ("dictionary_hash", pa.string()),
        ("doc_ids", pa.list_(pa.int64())),
        ("token_counts", pa.list_(pa.int64())),
        ("frame_ends", pa.list_(pa.int64())),
        ("frames", pa.binary()),
    ]
)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None, with_ids: bool = True
) -> DataFrame:
    """The stored documents: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the ids of all documents before this one. ``ids_crc32`` is the
    CRC-32 of the ids as little-endian unsigned 32-bit integers. With ``doc_ids``,
    only blocks that can hold them are read and only their frames decompressed.
    """
    dictionary_hash, width, content = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(content).hexdigest() != dictionary_hash:
        raise ValueError(f"the dictionary under {path} is damaged")
    stored = spark.read.parquet(f"{path}/blocks")
    # One row per shard, so the running total and the lookup stay small however many documents there are.
    sizes = stored.groupBy("shard").agg(F.sum("block_tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_start"))
    if doc_ids is not None:
        wanted = sorted({int(i) for i in doc_ids})
        may_hold = F.exists(F.lit(wanted), lambda i: i.between(F.col("first_doc"), F.col("last_doc")))
        stored = stored.where(may_hold) if wanted else stored.limit(0)
    else:
        wanted = None
    placed = stored.join(F.broadcast(offsets), "shard").select(
        (F.col("shard_start") + F.col("start_in_shard")).alias("start"),
        "dictionary_hash",
        "doc_ids",
        "token_counts",
        "frame_ends",
        "frames",
    )
    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    dictionary = bytes(content)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        chosen = None if wanted is None else set(wanted)
        for batch in batches:
            for row in range(batch.num_rows):
                start, made_with, ids, counts, ends, frames = (column[row].as_py() for column in batch.columns)
                if made_with != dictionary_hash:
                    raise ValueError("a block was compressed with another dictionary")
                out = []
                begin = 0
                for doc_id, n_tokens, end in zip(ids, counts, ends, strict=True):
                    if chosen is None or doc_id in chosen:
                        found = np.frombuffer(unpacker.decompress(frames[begin:end]), f"<u{width}").astype("<u4")
                        out.append((doc_id, start, len(found), zlib.crc32(found.tobytes()), found)[: len(names)])
                    start += n_tokens
                    begin = end
                if out:
                    columns = list(zip(*out, strict=True))
                    arrays = [pa.array(column, pa.int64()) for column in columns[:4]]
                    arrays += [pa.array(column, pa.list_(pa.int64())) for column in columns[4:]]
                    yield pa.RecordBatch.from_arrays(arrays, names=names)

    fields = [T.StructField(name, T.LongType()) for name in names[:4]]
    fields += [T.StructField("ids", T.ArrayType(T.LongType()))] * with_ids
    return placed.mapInArrow(unpack, T.StructType(fields))
