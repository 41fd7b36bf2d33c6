"""Near-duplicate embeddings through spherical-cap filters.

A filter is a direction; it holds the vectors that lie nearest to it. The directions
form a product code: a vector is cut into parts, each part has some codewords, and
every combination is a direction, so a vector's filters can be listed without looking
at all directions. The number of directions grows with the number of vectors, so a
vector meets a bounded number of unrelated ones. Of those that share a filter, the ones
whose sketches agree are taken together, and each such family is compared in full.
Only names and sketches are handed out per filter. A vector itself is moved once, to its family.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.llm.components import connected_components
from isotherm.operators.joins import join_measured
from isotherm.session import cut_lineage

PARTS = 3
# Filters that hold each vector.
FILTERS = 20
# Unrelated vectors that a vector meets in all its filters together, on average.
MEETINGS = 40
# Caps narrower than this sine would part near vectors; vectors of few components get fewer filters instead.
LEAST_SINE = 0.57
SKETCH_BITS = 64
# Groups up to this size have all their pairs looked at side by side.
SMALL_GROUP = 8
# Vectors of a family that one task compares at once; larger families are cut into such blocks.
BLOCK_ROWS = 2_048


class CapFilters:
    """The filter directions for vectors of one dimension, the same on every machine."""

    def __init__(self, dimension: int, vectors: int):
        rng = np.random.default_rng(dimension)
        self.rotation = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
        self.planes = rng.standard_normal((dimension, SKETCH_BITS))
        self.parts = np.array_split(np.arange(dimension), max(1, min(PARTS, dimension // 4)))
        directions = min(FILTERS**2 * vectors / MEETINGS, FILTERS / LEAST_SINE ** (dimension - 1))
        self.codewords = max(2, int(np.ceil(directions ** (1 / len(self.parts)))))
        self.codes = []
        for part in self.parts:
            words = rng.standard_normal((self.codewords, len(part)))
            self.codes.append(words / np.linalg.norm(words, axis=1, keepdims=True))

    def filters_of(self, units: np.ndarray) -> np.ndarray:
        """For each unit vector, the numbers of the filters nearest to it."""
        turned = units @ self.rotation
        sums, numbers = np.zeros((len(units), 1)), np.zeros((len(units), 1), np.int64)
        for part, code in zip(self.parts, self.codes, strict=True):
            # Only the best beginnings and the best codewords can make up the best combinations.
            scores, words = _highest(turned[:, part] @ code.T, np.broadcast_to(np.arange(self.codewords), (len(units), self.codewords)))
            totals = (sums[:, :, None] + scores[:, None, :]).reshape(len(units), -1)
            sums, numbers = _highest(totals, (numbers[:, :, None] * self.codewords + words[:, None, :]).reshape(len(units), -1))
        return numbers

    def sketches_of(self, units: np.ndarray) -> np.ndarray:
        """For each vector, on which side of each of some planes it lies, as the bits of a number."""
        return np.packbits(units @ self.planes > 0, axis=1).view(np.int64)[:, 0]


def _highest(scores: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if scores.shape[1] <= FILTERS:
        return scores, numbers
    best = np.argpartition(-scores, FILTERS - 1, axis=1)[:, :FILTERS]
    return np.take_along_axis(scores, best, axis=1), np.take_along_axis(numbers, best, axis=1)


@lru_cache(maxsize=8)
def filters_for(dimension: int, vectors: int) -> CapFilters:
    return CapFilters(dimension, vectors)


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The directions of an Arrow column's vectors, as one matrix per vector length, with their places in the column."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        rows = column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(places), length)
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        yield places, rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _post(vectors: DataFrame, count: int) -> DataFrame:
    """``node`` and ``sketch`` of every vector, once for each of its filters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            for places, units in _unit_rows(batch.column("vector")) if batch.num_rows else ():
                caps = filters_for(units.shape[1], count)
                numbers = caps.filters_of(units)
                # Vectors of different lengths never share a filter.
                columns = [numbers.ravel() + (units.shape[1] << 44)]
                columns += [np.repeat(values, numbers.shape[1]) for values in (nodes[places], caps.sketches_of(units))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["filter", "node", "sketch"])

    return vectors.select("node", "vector").mapInArrow(run, "filter long, node long, sketch long")


def _spanning_links(nodes: np.ndarray, sketches: np.ndarray, most_apart: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that hold together all nodes whose sketches differ in at most ``most_apart`` bits, without listing all pairs."""
    left = np.arange(len(nodes))
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            node = waiting.pop()
            near = np.bitwise_count(sketches[left] ^ sketches[node]) <= most_apart
            found, left = left[near], left[~near]
            waiting.extend(found)
            yield np.full(len(found), nodes[node]), nodes[found]


def _alike(posted: DataFrame, most_apart: int) -> DataFrame:
    """Links ``a``, ``b`` between vectors that share a filter and have similar sketches, or a way between them."""

    def links(rows: np.ndarray) -> pa.RecordBatch:
        # Equal vectors have equal names and count once.
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))]
        filters, nodes, sketches = rows[:, 0], rows[:, 1], rows[:, 2].astype(np.uint64)
        starts = np.flatnonzero(np.append(True, filters[1:] != filters[:-1]))
        sizes = np.diff(np.append(starts, len(filters)))
        small = np.repeat(sizes <= SMALL_GROUP, sizes)
        found = [(nodes[:0], nodes[:0])]
        for step in range(1, min(SMALL_GROUP, len(nodes))):
            near = small[step:] & (filters[step:] == filters[:-step])
            near &= np.bitwise_count(sketches[step:] ^ sketches[:-step]) <= most_apart
            found.append((nodes[:-step][near], nodes[step:][near]))
        for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
            found.extend(_spanning_links(nodes[start : start + size], sketches[start : start + size], most_apart))
        pairs = np.unique(np.column_stack([np.concatenate(side) for side in zip(*found, strict=True)]), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last filter of a batch may go on in the next one.
        held, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(np.column_stack([batch.column(name).to_numpy() for name in ("filter", "node", "sketch")]))
            rows += batch.num_rows
            if rows >= 100_000 and held[0][0, 0] != held[-1][-1, 0]:
                table = np.concatenate(held)
                end = np.searchsorted(table[:, 0], table[-1, 0])
                yield links(table[:end])
                held, rows = [table[end:]], len(table) - end
        if held:
            yield links(np.concatenate(held))

    return posted.repartition("filter").sortWithinPartitions("filter").mapInArrow(run, "a long, b long")


def _scaled(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of one family, which have one length, near 1 in size so that no square vanishes, and their norms."""
    length = len(column[0])
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)
    # Powers of two change no digit.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows, np.sqrt(np.einsum("ij,ij->i", rows, rows))


def _first_reached(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    first = np.full(len(near), -1)
    for start in range(len(near)):
        if first[start] < 0:
            first[start], waiting = start, [start]
            while waiting:
                found = np.flatnonzero(near[waiting.pop()] & (first < 0))
                first[found] = start
                waiting.extend(found)
    return first


FOUND = "node long, copies long, first_id long, others long, root long"


def _links_within(least_cosine: float, left: pa.Table, right: pa.Table | None = None) -> pa.Table:
    """How many vectors each one is linked with, and one node for all that links reach.

    Compares all rows of ``left`` with each other or, if given, with those of ``right``.
    """
    (x, x_norms), copies = _scaled(left.column("vector").combine_chunks()), left.column("copies").to_numpy()
    if right is None:
        near = np.triu(x @ x.T >= least_cosine * x_norms[:, None] * x_norms, 1)
        near |= near.T
        rows = left
    else:
        y, y_norms = _scaled(right.column("vector").combine_chunks())
        near = np.zeros((len(x) + len(y),) * 2, bool)
        near[: len(x), len(x) :] = x @ y.T >= least_cosine * x_norms[:, None] * y_norms
        near |= near.T
        rows, copies = pa.concat_tables([left, right]), np.append(copies, right.column("copies").to_numpy())
    roots = rows.column("node").to_numpy()[_first_reached(near)]
    return rows.select(["node", "copies", "first_id"]).append_column("others", pa.array(near @ copies)).append_column("root", pa.array(roots))


def _links_between_blocks(rows: DataFrame, least_cosine: float) -> DataFrame:
    """Links of families that are too large for one task: every block of a family meets every other one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                left, right = (pa.Table.from_struct_array(batch.column(name)[k].values) for name in ("rows", "others"))
                same = batch.column("block")[k] == batch.column("other_block")[k]
                yield from _links_within(least_cosine, left, None if same else right).to_batches()

    blocks = cut_lineage(rows.groupBy("family", "block").agg(F.collect_list(F.struct("node", "copies", "first_id", "vector")).alias("rows")))
    others = blocks.select(F.col("family").alias("other_family"), F.col("block").alias("other_block"), F.col("rows").alias("others"))
    # Blocks are read where they are stored, so no vector is moved once per block that it meets.
    met = blocks.hint("shuffle_replicate_nl").join(others, (F.col("family") == F.col("other_family")) & (F.col("block") <= F.col("other_block")))
    found = cut_lineage(met.select("block", "other_block", "rows", "others").mapInArrow(run, FOUND))
    roots = connected_components(found, "node", "root")
    totals = found.groupBy("node").agg(*(F.first(name).alias(name) for name in ("copies", "first_id")), F.sum("others").alias("others"))
    return totals.join(roots, "node", "left").select(
        "node", "copies", "first_id", "others", F.coalesce("component", "node").alias("root")
    )


def link_embeddings(
    vectors: DataFrame, least_cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Rows are linked when their cosine, in double precision, is at least
    ``least_cosine``; no pair below it is. A component is all that links reach, named
    after its smallest id, and that row is ``kept``. Equal vectors are linked. Vectors
    that are NULL, zero or hold NULL or non-finite components have no link and are kept;
    vectors of different lengths are never linked.
    """
    vector = F.col(vector_col)
    if vectors.schema[vector_col].dataType != T.ArrayType(T.FloatType(), vectors.schema[vector_col].dataType.containsNull):
        vector = vector.cast("array<double>")
    # A hash names equal vectors. Others have no name.
    named = vectors.select(F.col(id_col).alias("vec_id"), F.when(is_usable(vector), vector).alias("vector"))
    named = named.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    usable = named.where(F.col("vector").isNotNull())

    # Sketches of vectors at the least cosine differ in so many bits, give or take chance.
    share = float(np.arccos(np.clip(least_cosine, -1, 1)) / np.pi)
    most_apart = int(np.ceil(SKETCH_BITS * share + 3.5 * np.sqrt(SKETCH_BITS * share * (1 - share))))
    # The number of directions follows the size of the table in steps, not every single row.
    count = 1 << max(10, usable.count().bit_length())
    families = connected_components(_alike(_post(usable, count), most_apart), "a", "b").withColumnRenamed("component", "family")
    families = cut_lineage(families)
    large = cut_lineage(families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("blocks > 1"))
    families = join_measured(families, large, "family", "left")
    families = families.select("node", "family", F.coalesce(F.pmod(F.xxhash64("node"), "blocks"), F.lit(-1)).alias("block"))

    near = join_measured(usable, families, "node").repartition("family", "block")
    near = near.groupBy("family", "block", "node").agg(
        F.count("*").alias("copies"), F.min("vec_id").cast("long").alias("first_id"), F.first("vector").alias("vector")
    )
    found = near.where("block < 0").groupBy("family", "block").applyInArrow(lambda rows: _links_within(least_cosine, rows), FOUND)
    if not large.isEmpty():
        found = found.union(_links_between_blocks(near.where("block >= 0"), least_cosine))
    found = cut_lineage(found)
    alone = usable.groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").cast("long").alias("first_id")).where("copies > 1")
    alone = alone.join(found.select("node"), "node", "left_anti").select("*", F.lit(0).cast("long").alias("others"), F.col("node").alias("root"))
    placed = cut_lineage(found.union(alone))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = placed.join(smallest, "root").select("node", "component_id", (F.col("others") + F.col("copies") - 1).alias("n_links"))
    return (
        join_measured(named.select("vec_id", "node"), members, "node", "left")
        .withColumns({"component_id": F.coalesce("component_id", "vec_id"), "n_links": F.coalesce("n_links", F.lit(0)).cast("long")})
        .select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    )
