"""Nearest neighbours by multiprobe hashing with random projections.

Vectors are projected onto Gaussian directions, and every projection is cut into slots
of one width; a bucket is one combination of slots. The projected distance of two
vectors is Gaussian with their distance as its spread, so the chance that a neighbour
at a given distance lies in a bucket is known beforehand. A query first looks into its
own bucket, which tells how far its neighbours are at most. It then visits all buckets
that are likely enough to find a neighbour so far away with the wanted certainty.
All candidates met are ranked by their exact distance.

Candidates are stored once, bucket by bucket, and read where they are. A query carries
the least chance of the buckets it visits instead of their list, so neither memory nor
disk depends on how many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.llm.arrow import bound_batches
from isotherm.llm.embedding_links import is_usable
from isotherm.session import cut_lineage

# Candidates that a bucket holds on average; more candidates get more projections, not larger buckets.
BUCKET_ROWS = 1_600
# Width of a slot, as a multiple of the spread of the projected vectors.
SLOT_WIDTH = 2.0
# Effective number of slots of a projection at that width.
SLOTS = 2.4
# Vectors whose projections are measured to set the width; all vectors are indexed with it.
SAMPLE_ROWS = 2_000
# Slots on either side of a query's own that are considered.
REACH = 3
# A query that would have to visit more buckets than this is compared with everything.
MOST_VISITS = 20_000
# Candidates and queries compared at once.
GROUP_ROWS = (1_024, 2_048)
# Blocks of candidates that one task reads at least, so that few tasks report on each query.
TASK_BLOCKS = 16
MIX = np.uint64(0x9E3779B97F4A7C15)
_TAIL = np.linspace(-6, 6, 4_801)
_DENSITY = np.exp(-(_TAIL**2) / 2)
_BELOW = np.cumsum(_DENSITY) / _DENSITY.sum()


def rectangles(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of an Arrow column as one matrix per vector length, with their places in the column."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        chosen = column.take(pa.array(places))
        yield places, chosen.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(places), length)


class Slots:
    """The projections for vectors of one length, the same on every machine."""

    def __init__(self, length: int, projections: int, width: float):
        rng = np.random.default_rng(length)
        self.width = width
        self.directions = rng.standard_normal((length, projections))
        self.offsets = rng.random(projections)

    def positions(self, vectors: np.ndarray) -> np.ndarray:
        """Where each vector lies along each projection, in slots."""
        return vectors @ self.directions / self.width + self.offsets

    def chances(self, slots: np.ndarray, positions: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """How likely a neighbour at distance ``radii`` of ``positions`` lies in ``slots``, for each projection."""
        scale = self.width / np.maximum(radii, 1e-300)
        below, above = (np.interp((slots + edge - positions) * scale, _TAIL, _BELOW, 0, 1) for edge in (0, 1))
        return above - below

    def least_chance(self, position: np.ndarray, radius: float, least_success: float) -> float:
        """The least chance of the buckets to visit around ``position``, likeliest first.

        Together they hold a neighbour at distance ``radius`` with the chance
        ``least_success``. Zero, which is all buckets, if too many would be needed.
        """
        steps = np.floor(position)[:, None] + np.arange(-REACH, REACH + 1)
        chances = self.chances(steps, position[:, None], np.float64(radius))
        if not np.isfinite(radius) or chances.sum(axis=1).prod() < least_success:
            return 0.0
        # The most that the projections after each one can still contribute decides which beginnings stay.
        rest = np.append(np.cumprod(chances.max(axis=1)[::-1])[::-1][1:], 1.0)
        least = chances.max(axis=1).prod() / 4
        while True:
            products = np.ones(1)
            for chance, still in zip(chances, rest, strict=True):
                products = (products[:, None] * chance).ravel()
                products = products[products * still >= least]
            if products.sum() >= least_success:
                break
            if len(products) > MOST_VISITS:
                return 0.0
            least /= 4
        products = np.sort(products)[::-1]
        return float(products[min(np.searchsorted(np.cumsum(products), least_success), len(products) - 1)])


def bucket_numbers(slots: np.ndarray) -> np.ndarray:
    """One number for each combination of slots; a rare collision only adds candidates."""
    numbers = np.zeros(slots.shape[:-1], np.uint64)
    for column in np.moveaxis(np.floor(slots).astype(np.int64).view(np.uint64), -1, 0):
        numbers = (numbers ^ column) * MIX
        numbers ^= numbers >> np.uint64(29)
    return numbers.view(np.int64)


def _in_buckets(rows: DataFrame, projections: int, width: float) -> DataFrame:
    """Every row with its vector's length and bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, matrix in rectangles(batch.column("vector")) if batch.num_rows else ():
                numbers = bucket_numbers(Slots(matrix.shape[1], projections, width).positions(matrix))
                new = [pa.array(np.full(len(places), matrix.shape[1])), pa.array(numbers)]
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(places)).columns, *new], names=[*batch.schema.names, "length", "bucket"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *(T.StructField(name, T.LongType()) for name in ("length", "bucket"))]))


def _packed(rows: DataFrame, most_copies: int, block_rows: int) -> DataFrame:
    """Candidates in blocks, bucket by bucket, without repeated rows.

    Of equal vectors, only those with the ``most_copies`` smallest ids can be among the nearest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_name = last_id = None
        copies = 0
        for batch in batches:
            kept = []
            for k, (name, number) in enumerate(zip(batch.column("name").to_pylist(), batch.column("id").to_pylist(), strict=True)):
                if name != last_name:
                    last_name, last_id, copies = name, None, 0
                if number != last_id and copies < most_copies:
                    last_id, copies = number, copies + 1
                    kept.append(k)
            batch = batch.take(pa.array(kept, pa.int64()))
            for places, _ in rectangles(batch.column("vector")) if kept else ():
                for start in range(0, len(places), block_rows):
                    block = batch.take(pa.array(places[start : start + block_rows]))
                    lists = [pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column(name)) for name in ("id", "vector")]
                    yield pa.RecordBatch.from_arrays(lists, names=["ids", "vectors"])

    vector = rows.schema["vector"].dataType
    schema = T.StructType([T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("vectors", T.ArrayType(vector))])
    return rows.repartition("length", "bucket").sortWithinPartitions("length", "bucket", "name", "id").mapInArrow(run, schema)


class Nearest:
    """The ``most`` nearest candidates seen so far of each query of a block."""

    def __init__(self, queries: pa.StructArray, most: int, projections: int, width: float):
        self.most, self.numbers = most, queries.field("query").to_numpy()
        self.radii, self.least = (queries.field(name).to_numpy(zero_copy_only=False) for name in ("radius", "least_chance"))
        [(_, self.vectors)] = rectangles(queries.field("vector"))
        self.slots = Slots(self.vectors.shape[1], projections, width)
        self.positions = self.slots.positions(self.vectors)
        self.bounds = self.radii.copy()
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def _visited(self, buckets: np.ndarray) -> np.ndarray:
        """Which queries visit which buckets: without a least chance, only their own."""
        own = np.isnan(self.least)
        visited = np.ones((len(buckets), len(self.numbers)), bool)
        chances = np.ones(visited.shape)
        for k, slots in enumerate(buckets.T):
            values, which = np.unique(slots, return_inverse=True)
            visited &= ~own | (values[:, None] == np.floor(self.positions[:, k]))[which]
            if not own.all():
                chances *= self.slots.chances(values[:, None], self.positions[:, k], self.radii)[which]
        # A little less, as the same products may be rounded otherwise.
        return visited & (own | (chances >= self.least * (1 - 1e-9)))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        buckets, which = np.unique(np.floor(self.slots.positions(vectors)), axis=0, return_inverse=True)
        visited = self._visited(buckets)
        rows, columns = np.flatnonzero(visited.any(axis=1)[which]), np.flatnonzero(visited.any(axis=0))
        if not len(columns):
            return
        x, y = vectors[rows], self.vectors[columns]
        sizes = np.einsum("ij,ij->i", x, x)[:, None] + np.einsum("ij,ij->i", y, y)
        # Squares from inner products are quick but rounded; they only tell which pairs to measure.
        slack = 1e-12 * sizes
        squares = np.where(visited[which[rows]][:, columns], sizes - slack - 2 * (x @ y.T), np.inf)
        limits = self.bounds[columns] ** 2 * (1 + 1e-9)
        if len(rows) > self.most and np.count_nonzero(squares <= limits) > 2 * self.most * len(columns):
            limits = np.minimum(limits, np.partition(squares + 2 * slack, self.most - 1, axis=0)[self.most - 1])
        row, column = np.nonzero((squares <= limits) & (squares < np.inf))
        apart = x[row] - y[column]
        new = (columns[column], ids[rows[row]], np.sqrt(np.einsum("ij,ij->i", apart, apart)))
        query, vec_id, score = (np.concatenate(both) for both in zip(self.found, new, strict=True))
        order = np.lexsort((vec_id, score, query))
        query, vec_id, score = query[order], vec_id[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = (rank < self.most) & (score <= self.radii[query])
        last = kept & (rank == self.most - 1)
        self.bounds[query[last]] = score[last]
        self.found = query[kept], vec_id[kept], score[kept]


def _look(queries: DataFrame, blocks: DataFrame, most: int, projections: int, width: float) -> DataFrame:
    """The nearest candidates of each query in the buckets that it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            query, vec_id, score = nearest.found
            return pa.RecordBatch.from_arrays([pa.array(nearest.numbers[query]), pa.array(vec_id), pa.array(score)], names=["query", "vec_id", "score"])

        block = nearest = None
        for batch in batches:
            for k, number in enumerate(batch.column("block").to_pylist()):
                if number != block:
                    if nearest:
                        yield report()
                    block, nearest = number, Nearest(batch.column("queries")[k].values, most, projections, width)
                [(_, vectors)] = rectangles(batch.column("vectors")[k].values)
                if vectors.shape[1] == nearest.vectors.shape[1]:
                    nearest.add(batch.column("ids")[k].values.to_numpy(), vectors)
        if nearest:
            yield report()

    # Every block of queries meets every block of candidates, which are read where they are stored.
    met = queries.hint("shuffle_replicate_nl").join(blocks)
    return cut_lineage(_best(met.mapInArrow(run, "query long, vec_id long, score double"), most))


def _query_blocks(queries: DataFrame) -> DataFrame:
    """Queries with vectors of one length in blocks of about ``GROUP_ROWS[1]``."""
    blocks = max(1, -(-queries.count() // GROUP_ROWS[1]))
    block = F.struct(F.size("vector").alias("length"), F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("part"))
    grouped = queries.groupBy(block.alias("key")).agg(F.collect_list(F.struct("query", "vector", "radius", "least_chance")).alias("queries"))
    # One block in a task at a time, since the task gets it anew with each block of candidates.
    return cut_lineage(grouped.select(F.monotonically_increasing_id().alias("block"), "queries").repartition(blocks))


def _with_least_chance(queries: DataFrame, projections: int, width: float, least_success: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, matrix in rectangles(batch.column("vector")) if batch.num_rows else ():
                chosen, slots = batch.take(pa.array(places)), Slots(matrix.shape[1], projections, width)
                radii = chosen.column("radius").to_numpy(zero_copy_only=False)
                least = [slots.least_chance(own, radius, least_success) for own, radius in zip(slots.positions(matrix), radii, strict=True)]
                yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(least, pa.float64())], names=[*chosen.schema.names, "least_chance"])

    return queries.select("query", "vector", "radius").mapInArrow(run, "query long, vector array<double>, radius double, least_chance double")


def _best(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest different candidates of each query, over all buckets."""
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    least_success: float = 0.97,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest candidates found for each query.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller
    id. A row with the query's own id is not its neighbour. A neighbour as far away as
    the last one returned is found with the chance ``least_success``, nearer ones with
    a higher one. Queries with too few vectors around them are compared with all
    candidates, so every query gets ``k`` neighbours, or all if there are fewer.

    Rows without an id and vectors that are NULL, zero or hold NULL or non-finite
    components take no part; vectors of different lengths are never neighbours. A
    row that occurs repeatedly counts once. Other columns are ignored.
    """
    def usable(rows: DataFrame, vector: Column) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
        return rows.where(F.col("id").isNotNull() & is_usable(F.col("vector")))

    bound_batches(candidates.sparkSession)
    kind = candidates.schema[vector_col].dataType
    is_float = isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.FloatType)
    searched = usable(candidates, F.col(vector_col) if is_float else F.col(vector_col).cast("array<double>"))
    wanted = cut_lineage(usable(queries, F.col(vector_col).cast("array<double>")).distinct())
    same = cut_lineage(wanted.groupBy("vector").agg(F.min("id").alias("query"))).select("query", "vector")

    sample = searched.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).toArrow()["vector"].combine_chunks()
    spread = [Slots(matrix.shape[1], 32, 1.0).positions(matrix).std(axis=0).mean() for _, matrix in rectangles(sample)]
    width = SLOT_WIDTH * float(max(spread, default=0.0)) or 1.0
    projections = max(1, round(np.log(max(1, searched.count() / BUCKET_ROWS)) / np.log(SLOTS)))

    named = searched.withColumn("name", F.xxhash64("vector"))
    blocks = cut_lineage(_packed(_in_buckets(named, projections, width), k + 1, GROUP_ROWS[0]))
    blocks = blocks.coalesce(max(candidates.sparkSession.sparkContext.defaultParallelism, blocks.count() // TASK_BLOCKS))

    unlimited = F.lit(float("inf"))
    own = same.select("*", unlimited.alias("radius"), F.lit(float("nan")).alias("least_chance"))
    first = _look(_query_blocks(own), blocks, k + 1, projections, width)
    # What is farther away than enough candidates of the first look is not among the nearest.
    radius = first.where(F.col("rank") == k + 1).select("query", F.col("score").alias("radius"))
    bounded = same.join(radius, "query", "left").withColumn("radius", F.coalesce("radius", unlimited))
    further = cut_lineage(_with_least_chance(bounded, projections, width, least_success))
    second = _look(_query_blocks(further), blocks, k + 1, projections, width)

    found = _best(first.drop("rank").union(second.drop("rank")), k + 1).drop("rank")
    owners = wanted.join(same, "vector").select("query", F.col("id").alias("query_id"))
    ranked = owners.join(found, "query").where("query_id != vec_id")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
