"""Mixes sources to target weights by fitting each source's word budget exactly.

Documents are counted by source and exact length. Whole copies of a source cover
most of its budget; a subset-sum over the length counts covers the rest; seeded
hashes then choose which documents of each length get the extra copy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.ranking import global_row_number
from isotherm.llm.carry import bring_back, set_aside
from isotherm.session import cut_lineage

# No document is taken more often than this.
MAX_COPIES = 3
# Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
# The part of a budget, in words, that the exact subset-sum fits.
EXACT_WORDS = 1 << 16


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come nearest to ``budget``.

    ``sizes`` are distinct and positive. The same share of every length is taken
    first, then long documents while they fit; the last ``EXACT_WORDS`` or so are
    fitted by a bounded knapsack over the counts that are left.
    """
    total = int((sizes * counts).sum())
    budget = min(max(budget, 0), total)
    if not total or not budget:
        return np.zeros(len(sizes), dtype=np.int64)
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    order = np.argsort(-sizes)
    for k in order:
        if left <= EXACT_WORDS:
            break
        more = min(int(counts[k] - taken[k]), max(0, left - EXACT_WORDS // 2) // int(sizes[k]))
        taken[k] += more
        left -= more * int(sizes[k])
    return taken + _nearest_subset(sizes, counts - taken, left, order)


def _nearest_subset(sizes: np.ndarray, counts: np.ndarray, budget: int, order: np.ndarray) -> np.ndarray:
    taken = np.zeros(len(sizes), dtype=np.int64)
    usable = [k for k in order if counts[k] and sizes[k] < 2 * budget]
    if budget <= 0 or not usable:
        return taken
    limit = budget + int(min(sizes[k] for k in usable))
    reached = np.zeros(limit + 1, dtype=bool)
    reached[0] = True
    last = np.full(limit + 1, -1, dtype=np.int64)
    steps: list[tuple[int, int]] = []
    for k in usable:
        available, some = min(int(counts[k]), limit // int(sizes[k])), 1
        while available and not reached[budget]:
            some = min(some, available)
            width = some * int(sizes[k])
            new = np.flatnonzero(reached[:-width] & ~reached[width:]) + width
            reached[new] = True
            last[new] = len(steps)
            steps.append((k, some))
            available -= some
            some *= 2
        if reached[budget]:
            break
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - budget))])
    while at:
        k, some = steps[last[at]]
        taken[k] += some
        at -= some * int(sizes[k])
    return taken


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``target`` words of each source in ``sizes`` (``source``, ``source_key``, ``source_size``).

    Sources share all words by weight. A target stops at ``max_copies`` times its
    source's size, and what that frees is shared again by weight until none is above.
    """
    ranked = global_row_number(sizes, [F.col("source").asc_nulls_last()], "place")
    weight = F.lit(list(map(float, weights)))[(F.col("place") - 1) % len(weights)]
    ranked = ranked.withColumn("weight", weight).withColumn("ceiling", F.col("source_size") * float(max_copies))
    everything = float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    rate, capped = 0.0, -1
    while True:
        # Sources that the rate lifts above their ceiling stay there; the others share what is left.
        above = F.col("ceiling") < F.col("weight") * rate
        n_above, fixed, free = ranked.agg(
            F.count_if(above), F.sum(F.when(above, F.col("ceiling"))), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if n_above == capped or not free:
            break
        capped, rate = n_above, (everything - (fixed or 0.0)) / free
    return ranked.select("source_key", "source_size", F.least("ceiling", F.col("weight") * rate).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with how often the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` (words of its source, and
    those wanted), ``copies`` (0 to ``max_copies``) and ``taken`` (words taken,
    repeats counted). NULL texts have size 0 and take nothing; a NULL source is a
    source of its own, last in order. Every row stays, repeated rows too, and the
    same rows give the same mix. Existing columns with these names are replaced.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    used = [id_col, source_col, text_col]
    rows, docs = docs, set_aside(docs, used)
    # Buckets keep the rows of one source and length, perhaps a third of all, from meeting in one task.
    buckets = math.isqrt(docs.count()) + 1
    marked = docs.withColumns(
        {
            "source_key": F.coalesce(F.concat(F.lit("="), source_col), F.lit("")),
            "size": F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
            "pick": F.xxhash64(F.lit(seed), F.col(id_col)),
        }
    ).withColumn("bucket", F.pmod("pick", F.lit(buckets)))
    by_bucket = cut_lineage(
        marked.groupBy("source_key", F.col(source_col).alias("source"), "size", "bucket").agg(F.count("*").alias("n"))
    )
    sizes = by_bucket.groupBy("source_key", "source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(sizes, weights, max_copies)
    by_size = by_bucket.groupBy("source_key", "size").agg(F.sum("n").alias("n")).join(targets, "source_key")

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        """One source: a row per distinct length, never per document."""
        target, source_size = float(rows["target"].iloc[0]), int(rows["source_size"].iloc[0])
        whole = min(max_copies, int(target // source_size)) if source_size else 0
        sizes, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
        extra = np.zeros(len(rows), dtype=np.int64)
        if whole < max_copies:
            filled = sizes > 0
            extra[filled] = fit_budget(sizes[filled], counts[filled], round(target - whole * source_size))
        return rows[["source_key", "size", "source_size", "target"]].assign(whole=np.where(sizes > 0, whole, 0), extra=extra)

    planned = by_size.groupBy("source_key").applyInPandas(
        plan, "source_key string, size long, source_size long, target double, whole long, extra long"
    )
    earlier = Window.partitionBy("source_key", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        by_bucket.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(planned, ["source_key", "size"])
        .withColumn("extra", F.greatest(F.lit(0), F.least("n", F.col("extra") - F.col("before"))))
        .drop("n", "before", "source")
    )
    keys = ["source_key", "size", "bucket"]
    turn = F.row_number().over(Window.partitionBy(*keys).orderBy("pick", id_col))
    mixed = marked.join(quotas, keys).withColumn(
        "copies", (F.col("whole") + (turn <= F.col("extra")).cast("long")).cast("int")
    )
    return bring_back(mixed.withColumn("taken", F.col("size") * F.col("copies")), rows, used, added)


def take_copies(mixed: DataFrame) -> DataFrame:
    """Each row of a mix as often as it is taken."""
    repeated = set_aside(mixed, ["copies"]).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return bring_back(repeated, mixed, ["copies"])
