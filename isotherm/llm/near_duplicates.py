"""Near-duplicate documents through an inverted join of MinHash signatures.

Documents are posted under each (coordinate, value) pair of their signatures.
Two texts as similar as asked agree in at least ``least_matches`` coordinates, so
three steps leave out most postings without losing such a pair:

* a value that only one text has leads nowhere, and a text with too few shared
  values has no partner at all;
* of its shared values, a text keeps only as many of the rarest as a partner
  must meet (the prefix), so boilerplate values that many texts share are skipped;
* each text is compared with the most typical text that it meets first. Texts around
  one typical text are a family, whose members are compared by their full sets within
  one task; lists only have to lead to partners in other families.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.llm.arrow import with_batch_columns
from isotherm.llm.components import connected_components
from isotherm.llm.shingles import WordHashes, shingle_set
from isotherm.operators.joins import measured
from isotherm.session import cut_lineage

COORDINATES = 128
# Share of the pairs just as similar as asked that may agree in fewer coordinates than are required.
MISSED = 1 / 4_000
# The first look posts only these; a partner agrees in all that are required but the others.
FIRST_COORDINATES = 48
# Below this similarity a partner need not agree in any coordinate of the first look.
LEAST_PERCENT = 80
# Texts of one list, and of one family, that are compared at once; more are compared block by block.
BLOCK = 4_096
FAMILY_BLOCK = 1_024
# Share of shingles that may differ between a text and the typical text of its family.
FAMILY_DISTANCE = 0.5

# Texts that meet in open lists are also compared by a finer sketch, of one byte a coordinate.
SKETCH_COORDINATES = 512
SKETCH_MISSED = 1 / 50_000


@lru_cache
def least_matches(percent: int, coordinates: int = COORDINATES, missed: float = MISSED) -> int:
    """In how many coordinates all but a share ``missed`` of the pairs ``percent`` per cent alike agree at least."""
    alike = percent / 100
    below, k = 0.0, 0
    while k < coordinates:
        below += math.comb(coordinates, k) * alike**k * (1 - alike) ** (coordinates - k)
        if below > missed:
            break
        k += 1
    return k


def _hash_functions(seed: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    factors = rng.integers(1, 1 << 31, number, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, rng.integers(0, 1 << 32, number, dtype=np.uint32)


SIGNATURE_FUNCTIONS = _hash_functions(20_240_501, COORDINATES)
SKETCH_FUNCTIONS = _hash_functions(20_240_502, SKETCH_COORDINATES)


def signature(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray] = SIGNATURE_FUNCTIONS) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    factors, offsets = functions
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, dtype=np.uint32)
    for begin in range(0, len(low), 4096):
        values = factors[:, None] * low[None, begin : begin + 4096] + offsets[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _sketch(sets: DataFrame) -> DataFrame:
    """``text_id`` and ``sketch``: the low bytes of a longer signature of each shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = (row.values.to_numpy().view(np.uint64) for row in batch.column("shingles"))
            sketches = [signature(row, SKETCH_FUNCTIONS).astype(np.uint8).tobytes() for row in shingles]
            yield pa.RecordBatch.from_arrays([batch.column("text_id"), pa.array(sketches, pa.binary())], names=["text_id", "sketch"])

    return sets.select("text_id", "shingles").mapInArrow(run, "text_id long, sketch binary")


def _sign(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` with the size, digest and signature of each text's shingle set instead of the text."""

    def start():
        hashes = WordHashes()

        def compute(texts: pa.Array) -> list[pa.Array]:
            sizes, digests, signatures = [], [], []
            for text in texts:
                shingles = shingle_set(hashes.of_text(text.as_py() or ""), width)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            return [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())]

        return compute

    fields = [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("signature", T.BinaryType()),
    ]
    return with_batch_columns(docs, ["text"], fields, start, drop=["text"])


def _post(texts: DataFrame, coordinates: int) -> DataFrame:
    """One row per text and coordinate: ``key`` names the coordinate and its value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(coordinates, dtype=np.int64) << 32
        for batch in batches:
            for begin in range(0, batch.num_rows, 2048):
                ids, signatures = (column.slice(begin, 2048) for column in batch.columns)
                values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, COORDINATES)
                keys = values[:, :coordinates].astype(np.int64) | places
                owners = np.repeat(ids.to_numpy(), coordinates)
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(keys.ravel())], names=["text_id", "key"])

    return texts.select("text_id", "signature").mapInArrow(run, "text_id long, key long")


def _shared(posted: DataFrame) -> DataFrame:
    """Postings whose value at least two texts have, with the number of those texts."""
    counts = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return posted.join(counts, "key")


def _prefixes(texts: DataFrame, percent: int) -> DataFrame:
    """The lists in which every possible pair meets: ``key``, ``text_id``, and how typical the text is."""
    matches = least_matches(percent)
    first_matches = matches - (COORDINATES - FIRST_COORDINATES)
    first = _shared(_post(texts, FIRST_COORDINATES)).groupBy("text_id").agg(F.count("*").alias("m"))
    candidates = cut_lineage(texts.join(first.where(F.col("m") >= first_matches).select("text_id"), "text_id"))
    own = Window.partitionBy("text_id")
    ranked = _shared(_post(candidates, COORDINATES)).withColumns(
        {
            "m": F.count("*").over(own),
            "typical": F.sum("n").over(own),
            "place": F.row_number().over(own.orderBy("n", "key")),
        }
    )
    kept = ranked.where(F.col("place") <= F.col("m") - (matches - 1)).select("key", "text_id", "typical")
    return cut_lineage(kept)


def _units(members: DataFrame, differ: list[str], size: int) -> DataFrame:
    """``members`` once for each pair of blocks, ``low`` and ``high``, in which their ``key`` compares them.

    Keys whose rows all have the same value in a column of ``differ`` have nothing to compare.
    """
    several = F.lit(True)
    for name in differ:
        several = several & (F.min(name) != F.max(name))
    keys = members.groupBy("key").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"), several.alias("several"))
    rows = members.join(keys.where("several"), "key").withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.select(*members.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _compare_units(units: DataFrame, compare: Callable[[pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Pairs ``a`` and ``b`` that ``compare`` finds in the rows of each unit."""

    def found(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        pairs = [pair for begin, end in zip(starts[:-1], starts[1:], strict=True) for pair in compare(table.slice(begin, end - begin))]
        if pairs:
            a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
            # Lists of the same texts often follow each other.
            ends = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in ends], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([carried, table]).combine_chunks() if carried is not None else table
            if table.num_rows:
                unit = np.stack([table[name].to_numpy().astype(np.int64) for name in ("key", "low", "high")])
                starts = np.flatnonzero(np.concatenate([[True], (unit[:, 1:] != unit[:, :-1]).any(axis=0)]))
                # The last unit may go on in the next batch.
                yield from found(table, starts)
                carried = table.slice(starts[-1])
        if carried is not None:
            yield from found(carried, np.array([0, carried.num_rows]))

    ordered = units.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return ordered.mapInArrow(run, "a long, b long")


def _link_families(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all texts of a family that links connect, found on their full shingle sets."""

    def compare(unit: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, blocks = unit["text_id"].to_numpy(), unit["block"].to_numpy()
        groups = unit["group"].to_numpy().copy()
        between_blocks = unit["low"][0].as_py() != unit["high"][0].as_py()
        rows = pa.concat_arrays(unit["shingles"].chunks)
        sizes = rows.value_lengths().to_numpy().astype(np.int64)
        codes = np.unique(rows.flatten().to_numpy(), return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        marked = np.zeros(codes.max() + 1, np.int32)
        names, counts = np.unique(groups, return_counts=True)
        # One text of every pair that is still apart is outside the largest group.
        for k in np.flatnonzero(groups != names[counts.argmax()]):
            others = groups != groups[k]
            if between_blocks:
                others &= blocks != blocks[k]
            if not others.any():
                continue
            own = codes[starts[k] : starts[k] + sizes[k]]
            marked[own] = 1
            common = np.add.reduceat(marked[codes], starts)
            marked[own] = 0
            linked = np.flatnonzero(others & (common * 100 >= (sizes + sizes[k] - common) * percent))
            if len(linked):
                joined, first = np.unique(groups[linked], return_index=True)
                yield np.full(len(joined), ids[k]), ids[linked[first]]
                groups[np.isin(groups, joined)] = groups[k]

    members = families.select(F.col("family").alias("key"), "text_id", "group")
    return _compare_units(_units(members, ["group"], FAMILY_BLOCK).join(sets, "text_id"), compare)


def _apart(postings: DataFrame, families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different families that meet in a list, agree in enough coordinates, and are not connected yet."""
    matches = least_matches(percent, SKETCH_COORDINATES, SKETCH_MISSED)

    def compare(unit: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, groups, kin, blocks = (unit[name].to_numpy() for name in ("text_id", "group", "family", "block"))
        between_blocks = unit["low"][0].as_py() != unit["high"][0].as_py()
        sketches = np.frombuffer(b"".join(unit["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH_COORDINATES)
        names, counts = np.unique(kin, return_counts=True)
        outside = kin != names[counts.argmax()]
        for k in np.flatnonzero(outside):
            others = (groups != groups[k]) & (kin != kin[k])
            if between_blocks:
                others &= blocks != blocks[k]
            # Of two texts outside the largest family, the first one looks at the other.
            others[:k] &= ~outside[:k]
            near = np.flatnonzero(others)
            near = near[(sketches[near] == sketches[k]).sum(axis=1) >= matches]
            yield np.full(len(near), ids[k]), ids[near]

    members = cut_lineage(postings.select("key", "text_id").join(families, "text_id"))
    units = _units(members, ["group", "family"], BLOCK)
    sketches = _sketch(sets.join(units.select("text_id").distinct(), "text_id"))
    # Texts that meet in several lists are found in each of them.
    return _compare_units(units.join(sketches, "text_id"), compare).distinct()


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with the ``distance`` of their full shingle sets and whether that makes them ``linked``."""
    both = pairs.join(sets.withColumnsRenamed({"text_id": "a", "shingles": "set_a"}), "a")
    both = both.join(sets.withColumnsRenamed({"text_id": "b", "shingles": "set_b"}), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    sized = both.select(*pairs.columns, common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
    union = F.col("total") - F.col("common")
    compared = sized.withColumns(
        {"distance": 1 - F.col("common") / union, "linked": F.col("common") * 100 >= union * percent}
    )
    return compared.drop("common", "total")


def _placed(texts: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """``texts`` with the component that ``links`` put each in: its own id where nothing is linked with it."""
    groups = connected_components(links, "a", "b").select(F.col("node").alias("text_id"), F.col("component").alias(name))
    return texts.join(groups, "text_id", "left").withColumn(name, F.coalesce(name, "text_id"))


def _shingle_sets(docs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of ``texts``, read again from one document of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for row in range(batch.num_rows):
                text_id, digest, text = (column[row].as_py() for column in batch.columns)
                shingles = shingle_set(hashes.of_text(text), width)
                if hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() == digest:
                    columns = [pa.array([text_id]), pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["text_id", "shingles"])

    chosen = docs.where("text is not null").join(measured(texts.select("doc_id", "text_id", "digest")), "doc_id")
    sets = chosen.select("text_id", "digest", "text").mapInArrow(run, "text_id long, shingles array<long>")
    return cut_lineage(sets.dropDuplicates(["text_id"]))


def group_near_duplicates(
    docs: DataFrame, percent: int = 85, width: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked when their sets of ``width``-word shingles are at least
    ``percent`` per cent alike (intersection over union; ``LEAST_PERCENT`` or more). A component is
    all that links reach; its id is its smallest document id, and only that document
    is ``kept``. A text with fewer words is one shingle. Texts that are NULL or have
    no words are linked with nothing and kept. Rows that share an id are one document.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"signatures are matched for a similarity of at least {LEAST_PERCENT} per cent")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = cut_lineage(_sign(docs, width))
    same = signed.where("digest is not null").groupBy("digest")
    # Copies are one text from here on; its number stays fixed once it is stored.
    texts = cut_lineage(
        same.agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")).withColumn(
            "text_id", F.monotonically_increasing_id()
        )
    )
    postings = _prefixes(texts, percent)
    typical = postings.groupBy("key").agg(F.max(F.struct("typical", "text_id")).alias("centre"))
    # A text's centre is the most typical text that it meets, which may be the text itself.
    stars = postings.join(typical, "key").groupBy(F.col("text_id").alias("a")).agg(F.max("centre").alias("centre"))
    stars = stars.select("a", F.col("centre.text_id").alias("b"))
    sets = _shingle_sets(docs, texts.join(stars.select(F.col("a").alias("text_id")), "text_id"), width)
    stars = cut_lineage(_compared(stars, sets, percent))
    links = stars.where("linked").select("a", "b")
    families = _placed(stars.select(F.col("a").alias("text_id")), stars.where(F.col("distance") <= FAMILY_DISTANCE), "family")
    families = cut_lineage(families)
    links = links.union(cut_lineage(_link_families(_placed(families, links, "group"), sets, percent)))
    apart = _apart(postings, _placed(families, links, "group"), sets, percent)
    links = links.union(cut_lineage(_compared(apart, sets, percent).where("linked").select("a", "b")))
    placed = _placed(texts, links, "component")
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    members = placed.join(smallest, "component").select("digest", "component_id")
    result = signed.join(members, "digest", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
