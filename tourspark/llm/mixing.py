"""Mixing sources to target weights by dependent rounding of copy counts.

Every source gets a target number of words. Each of its documents should then be
taken ``target / source size`` times on average, which is rarely a whole number.
Pivotal rounding makes it whole: two documents with fractional copies trade words
in a random direction until one of them has none or a full copy. A trade keeps the
expected copies of both and the words of the source. Slices of a source settle in
parallel, each leaves at most one fractional document, and these residuals settle
among themselves on the next level of a reduction tree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourspark.llm.store import keep, words_of

# Documents that one task settles in one call.
SLICE = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: one row (source, n_docs, source_size, target) per source.

    Sources in order of code point, null last, weigh ``weights`` in turn and share
    ``share`` times all words. No source gives over ``most`` times its words; what is
    left over goes to the others by weight. Raising one common level until the capped
    shares add up gives the same targets as resharing round by round.
    """
    by_source = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    # One row per source, so these windows stay small.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    capped = by_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weight
    leveled = capped.withColumn("level", level)
    reached = F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(reached * F.col("weight"), F.col("cap")))
    return leveled.withColumn("target", target).select("source", "n_docs", "source_size", "target")


def settle(sizes: np.ndarray, fractions: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round fractions in pairs, keeping ``sum(sizes * fractions)``; at most one stays between 0 and 1."""
    size, x = sizes.tolist(), fractions.tolist()
    held = -1
    for j, draw in enumerate(draws.tolist()):
        if not 0 < x[j] < 1:
            continue
        if held < 0:
            held = j
            continue
        room, gift = size[held] * (1 - x[held]), size[j] * x[j]
        back, space = size[held] * x[held], size[j] * (1 - x[j])
        to_held, to_j = min(room, gift), min(back, space)
        if draw * (to_held + to_j) < to_j:
            ends_held, ends_j = room <= gift, gift <= room
            x[held] = 1.0 if ends_held else x[held] + to_held / size[held]
            x[j] = 0.0 if ends_j else x[j] - to_held / size[j]
        else:
            ends_held, ends_j = back <= space, space <= back
            x[held] = 0.0 if ends_held else x[held] - to_j / size[held]
            x[j] = 1.0 if ends_j else x[j] + to_j / size[j]
        if not 0 < x[held] < 1:
            held = j if 0 < x[j] < 1 else -1
    return np.array(x)


def _settle_slice(rows: pd.DataFrame) -> pd.DataFrame:
    # Larger documents first, so that what stays open at the end tends to be small.
    rows = rows.sort_values(["size", "doc_id", "draw"], ascending=[False, True, True], kind="stable")
    return rows.assign(fraction=settle(rows["size"].to_numpy(), rows["fraction"].to_numpy(), rows["draw"].to_numpy()))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                seed: int = 11, slice_rows: int = SLICE) -> DataFrame:
    """How often each document enters a mix whose sources have given weights.

    Takes doc_id, text and source; returns doc_id, size (words), source_size, target
    (words wanted from its source) and copies (0 to ``most``), one row per input row.
    The copies of a source add up to its target, but for less than its best closing
    document. A rerun gives the same copies.

    Null and empty texts have no words and get no copies; a null source is a source of
    its own; equal rows may differ in copies only if the slice they share parts them.
    An empty table gives an empty result. Other columns are ignored.
    """
    # Ids may repeat, so every row gets a number of its own.
    sizes = keep(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size")), "mix-sizes")
    sources = keep(source_targets(sizes, weights, share, most).withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long")), "mix-sources")
    largest = sources.agg(F.max("n_docs")).first()[0] or 0

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.abs(F.xxhash64("doc_id", "size", F.lit(seed))) / F.lit(float(2 ** 63))
    rows = (sizes.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source")))
            .select("row", "doc_id", "size", "source_size", "target", "source_no", rate.alias("rate"), draw.alias("draw"),
                    F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), F.ceil(F.col("n_docs") / slice_rows)).alias("slice"))
            .withColumn("whole", F.floor("rate")).withColumn("fraction", F.col("rate") - F.col("whole")).drop("rate"))
    is_open = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    done = []
    slices = math.ceil(largest / slice_rows)
    while True:
        settled = rows.groupBy("source_no", "slice").applyInPandas(_settle_slice, rows.schema)
        settled = keep(settled, "mix-level")
        if slices <= 1:
            done.append(settled.withColumn("fraction", F.round("fraction")))
            break
        done.append(settled.where(~is_open))
        # The few open documents of the slices meet on the next level.
        rows = settled.where(is_open).withColumn("slice", F.floor(F.col("slice") / slice_rows)).withColumn(
            "draw", F.abs(F.xxhash64("doc_id", "size", "draw")) / F.lit(float(2 ** 63)))
        slices = math.ceil(slices / slice_rows)
    everything = done[0]
    for level in done[1:]:
        everything = everything.unionByName(level)
    return _close(everything.withColumn("copies", (F.col("whole") + F.col("fraction")).cast("long")), most)


def _close(rounded: DataFrame, most: int) -> DataFrame:
    """Undo what rounding the last open document of a source added or took.

    Of all documents of the source, the one whose size is nearest to the error
    gains or loses a copy, if that brings the source closer to its target.
    """
    over = rounded.groupBy("source_no").agg(
        (F.sum(F.col("copies") * F.col("size")) - F.first("target")).alias("over"))
    error = keep(over.withColumnRenamed("source_no", "error_of"), "mix-errors")
    rest = F.abs(F.abs("over") - F.col("size"))
    can_move = F.when(F.col("over") > 0, F.col("copies") > 0).otherwise(F.col("copies") < most)
    chosen = (rounded.join(error, F.col("source_no") == F.col("error_of"))
              .where((F.col("size") > 0) & can_move & (rest < F.abs("over")))
              .groupBy("source_no").agg(F.min(F.struct(rest.alias("rest"), F.col("doc_id").alias("id"), F.col("row").alias("row"),
                                                       F.signum("over").cast("long").alias("step"))).alias("best")))
    moves = keep(chosen.select(F.col("source_no").alias("move_of"), F.col("best.row").alias("move_row"), "best.step"), "mix-moves")
    return (rounded.join(moves, (F.col("source_no") == F.col("move_of")) & (F.col("row") == F.col("move_row")), "left")
            .select("row", "doc_id", "size", "source_size", "target",
                    (F.col("copies") - F.coalesce("step", F.lit(0))).alias("copies")))
