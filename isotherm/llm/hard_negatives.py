"""Hard negatives by exact inner products from subset-sum tables (the method of the Four Russians).

Vectors become integers. For every eight dimensions, an anchor gets a table with the
sums of all 256 subsets of its components there. A candidate is stored as bit planes:
one byte says which of eight components have a given bit set. That byte looks up what
the bit contributes to the inner product; shifting and adding the planes gives the
exact product without multiplying.

Candidates and anchors are packed into blocks, and every block of anchors meets every
block of candidates, so a task never holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.arrow import bound_batches
from isotherm.session import cut_lineage

GROUP = 8
ANCHOR_BLOCK = 256
# Blocks of anchors that one task compares with its blocks of candidates, one after the other.
TASK_BLOCKS = 16
NOTHING = np.iinfo(np.int64).min
# For each byte, which of the eight components it stands for.
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def as_integers(column: pa.Array, scale: float) -> np.ndarray:
    """``floor(scale * x)`` of all components; shorter vectors are filled up with zeros to whole groups."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    width = -(-max(lengths, default=0) // GROUP) * GROUP
    matrix = np.zeros((len(lengths), width), np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix[np.arange(width) < lengths[:, None]] = np.floor(scale * values)
    return matrix


def bit_planes(matrix: np.ndarray) -> np.ndarray:
    """The bits of all components as bytes, by plane, group and row; the last plane is the sign's."""
    largest = np.maximum(matrix, ~matrix).max(initial=0)
    planes = np.arange(int(largest).bit_length() + 1)[:, None, None]
    bits = ((matrix >> planes) & 1).astype(np.uint8)
    return np.ascontiguousarray(np.packbits(bits, axis=2).transpose(0, 2, 1))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of dimensions and each byte, the sum of the components it picks from every anchor."""
    groups = anchors.reshape(len(anchors), -1, GROUP)
    sums = np.einsum("bk,agk->gba", SUBSETS, groups)
    # Half as wide numbers are looked up twice as fast.
    small = np.abs(anchors).sum(axis=1).max(initial=0) < 2**31
    return np.ascontiguousarray(sums, np.int32 if small else np.int64)


def inner_products(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows behind ``planes`` with all anchors behind ``tables``."""
    scores = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    for weight, plane in enumerate(planes):
        part = np.zeros(scores.shape, tables.dtype)
        for table, chosen in zip(tables, plane, strict=False):
            part += table[chosen]
        if weight + 1 < len(planes):
            scores += part.astype(np.int64) << weight
        else:
            scores -= part.astype(np.int64) << weight
    return scores


class Leaders:
    """The best few scores of every column seen so far, ties by smaller id."""

    def __init__(self, columns: int, most: int):
        self.scores = np.full((most, columns), NOTHING)
        self.ids = np.zeros((most, columns), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, eligible: np.ndarray) -> None:
        """Takes in a block of rows in ascending order of ``ids``."""
        left, columns = np.where(eligible, scores, NOTHING), np.arange(scores.shape[1])
        all_scores, all_ids = [self.scores], [self.ids]
        for _ in range(min(len(self.scores), len(ids))):
            first = left.argmax(axis=0)
            all_scores.append(left[first, columns][None])
            all_ids.append(ids[first][None])
            left[first, columns] = NOTHING
        merged, merged_ids = np.concatenate(all_scores), np.concatenate(all_ids)
        # Complements sort from high to low without overflowing.
        order = np.lexsort((merged_ids, ~merged), axis=0)[: len(self.scores)]
        self.scores, self.ids = (np.take_along_axis(values, order, axis=0) for values in (merged, merged_ids))

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Column, id and score of all that were found."""
        _, columns = places = np.nonzero(self.scores != NOTHING)
        return columns, self.ids[places], self.scores[places]


def _pack_candidates(rows: DataFrame, scale: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                batch = batch.take(pa.array(np.argsort(batch.column("id").to_numpy(), kind="stable")))
                planes = bit_planes(as_integers(batch.column("vector"), scale))
                columns = [[batch.column("id").to_pylist()], [batch.column("label").to_pylist()], [planes.shape[0]], [planes.tobytes()]]
                types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
                arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["ids", "labels", "n_planes", "planes"])

    return rows.mapInArrow(run, "ids array<long>, labels array<long>, n_planes long, planes binary")


def _compare(
    anchors: DataFrame,
    candidates: DataFrame,
    scale: float,
    start: Callable[[pa.StructArray], tuple[Callable[[np.ndarray, np.ndarray, np.ndarray], None], Callable[[], list]]],
    schema: str,
) -> DataFrame:
    """Scores every block of ``candidates`` against every block of ``anchors``.

    ``start`` gets the anchors of a block and returns two functions: one takes the
    scores, ids and labels of each block of candidates, the other returns the result's columns.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = finish = None
        for batch in batches:
            blocks, anchor_rows = batch.column("block").to_pylist(), batch.column("anchors")
            counts, planes = batch.column("n_planes").to_pylist(), batch.column("planes")
            for k, number in enumerate(blocks):
                if number != block:
                    if finish:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, finish())), names=names)
                    own = anchor_rows[k].values
                    # An anchor may come once per positive; its tables are needed once.
                    _, once, which = np.unique(own.field("id").to_numpy(), return_index=True, return_inverse=True)
                    tables, block = subset_sums(as_integers(own.field("vector"), scale)[once]), number
                    add, finish = start(own)
                ids, labels = (batch.column(name)[k].values.to_numpy() for name in ("ids", "labels"))
                bits = np.frombuffer(planes[k].as_buffer(), np.uint8).reshape(counts[k], -1, len(ids))
                add(inner_products(tables, bits)[:, which], ids, labels)
        if finish:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, finish())), names=names)

    packed = anchors.withColumn("block", F.floor(F.monotonically_increasing_id() / ANCHOR_BLOCK))
    packed = cut_lineage(packed.groupBy("block").agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors")))
    packed = packed.coalesce(-(-packed.count() // TASK_BLOCKS) or 1)
    # The anchors are a stated set of queries: all their blocks meet all blocks of candidates.
    return packed.hint("shuffle_replicate_nl").join(candidates).mapInArrow(run, schema)


def _top(found: DataFrame, by: list[str], score: str, other: str, most: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: float = 256.0,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """The hardest rows of other labels for each anchor and each of its nearest rows of the same label.

    A row's score is the inner product of ``floor(scale * x)`` with the anchor; ties go
    to the smaller id. The positives of an anchor are its first ``n_positives`` rows of
    the same label, itself left out. For each positive, the first ``n_negatives`` rows of
    other labels are returned whose score lies between ``least_percent`` and
    ``most_percent`` per cent of the positive's: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, or with NULL or non-finite components, take no part.
    Missing components of shorter vectors count as zero. A row that occurs repeatedly
    counts once. Scores must fit in 64 bits. Other columns are ignored.
    """
    bound_batches(rows.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    wanted, searched = (
        table.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).cast("long").alias("label"),
            F.col(vector_col).cast("array<double>").alias("vector"),
        )
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
        .distinct()
        for table in (anchors, rows)
    )
    candidates = cut_lineage(_pack_candidates(searched, scale))
    wanted = cut_lineage(wanted)

    def same_label(own: pa.StructArray):
        anchor_ids, anchor_labels = (own.field(name).to_numpy() for name in ("id", "label"))
        best = Leaders(len(own), n_positives)

        def add(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
            best.add(scores, ids, (labels[:, None] == anchor_labels) & (ids[:, None] != anchor_ids))

        def finish() -> list:
            columns, ids, scores = best.found()
            return [anchor_ids[columns], ids, scores]

        return add, finish

    positives = _compare(wanted, candidates, scale, same_label, "id long, positive_id long, positive_score long")
    positives = _top(positives, ["id"], "positive_score", "positive_id", n_positives).drop("rank")

    def other_label(own: pa.StructArray):
        ids_of, labels_of, positive_ids, positive_scores = (
            own.field(name).to_numpy() for name in ("id", "label", "positive_id", "positive_score")
        )
        least, most = -(-least_percent * positive_scores // 100), most_percent * positive_scores // 100
        best = Leaders(len(own), n_negatives)

        def add(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
            best.add(scores, ids, (labels[:, None] != labels_of) & (scores >= least) & (scores <= most))

        def finish() -> list:
            columns, ids, scores = best.found()
            return [ids_of[columns], positive_ids[columns], ids, positive_scores[columns], scores]

        return add, finish

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    negatives = _compare(wanted.join(positives, "id"), candidates, scale, other_label, schema)
    return _top(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
