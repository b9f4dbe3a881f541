"""Exact top-k search with a vector-approximation file.

Vectors are stored exactly, and once more as cells of one byte per component. A scan of the
cells bounds every score from both sides; only vectors whose upper bound reaches the kth best
lower bound are candidates. Exact vectors are then read in the order of their upper bounds: after
the first few, only those whose bound still reaches the kth best exact score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourspark.llm.store import beside, keep

# Vectors per block of the approximation file, and most blocks of cells or of queries that one task brings together.
BLOCK_ROWS, GROUP_BLOCKS = 2048, 32
# Queries whose bounds are held at once.
QUERY_ROWS = 64


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """Usable vectors, each with a row number of its own, since ids may repeat."""
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    return keep(df.where(usable).select(F.monotonically_increasing_id().alias("row"), "vec_id",
                                        F.size("vector").alias("width"), "vector"), name)


def _blocks(df: DataFrame, values: str, kind: str, rows_per_block: int) -> DataFrame:
    """Rows of equal width in blocks of bytes: (width, row, vec_id, ``values``)."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby("width"):
                for at in range(0, len(same), rows_per_block):
                    some = same.iloc[at:at + rows_per_block]
                    yield pd.DataFrame([{"width": width, "row": some["row"].to_numpy("<i8").tobytes(),
                                         "vec_id": some["vec_id"].to_numpy("<i8").tobytes(),
                                         values: np.stack(some[values].to_numpy()).astype(kind).tobytes()}])

    return df.select("width", "row", "vec_id", values).mapInPandas(pack, f"width int, row binary, vec_id binary, {values} binary")


def approximation_file(vectors: DataFrame, levels: int) -> DataFrame:
    """Numbered vectors as cells, in blocks; ``low`` is where the first cell begins and ``step`` how many values one holds."""
    ends = vectors.groupBy("width").agg(F.min(F.array_min("vector")).cast("double").alias("low"),
                                        F.max(F.array_max("vector")).cast("double").alias("high"))
    sizes = keep(ends.select("width", F.coalesce("low", F.lit(0.0)).alias("low"), F.greatest(
        F.lit(1.0), F.ceil((F.col("high") - F.col("low") + 1) / levels).cast("double")).alias("step")), "cell-sizes")
    cells = F.transform("vector", lambda v: F.floor((v.cast("double") - F.col("low")) / F.col("step")).cast("int"))
    placed = vectors.join(beside(sizes), "width").withColumn("cells", cells)
    return keep(_blocks(placed, "cells", "u1", BLOCK_ROWS).join(beside(sizes), "width"), "vector-cells")


def scan_cells(cells: DataFrame, queries: DataFrame, pick: Callable[[np.ndarray, float], np.ndarray]) -> DataFrame:
    """Upper bounds of scores by the cells alone: (query, row, high), for the vectors that ``pick`` chooses.

    ``queries`` has row, vec_id, width, vector and least; ``pick(bounds, least)`` returns places. Blocks of either
    side are dealt into groups, and each pair of groups is one piece of work, so neither side is held whole anywhere.
    """
    asked = keep(_blocks(queries.withColumn("vector", F.concat(F.transform("vector", lambda v: v.cast("double")), F.array("least"))),
                         "vector", "<f8", BLOCK_ROWS // 8), "query-blocks")
    # Small tables are still spread over some tasks.
    groups = [min(max(n, 1), max(4, -(-n // GROUP_BLOCKS))) for n in (cells.count(), asked.count())]
    own = lambda name, n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int").alias(name)
    all_ = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    stored = cells.select("*", own("part", groups[0]), all_("ask", groups[1]))
    asked = asked.select("*", all_("part", groups[0]), own("ask", groups[1]))

    def bound(blocks: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(blocks) and len(queries):
            width, low, step = int(blocks["width"].iloc[0]), blocks["low"].iloc[0], blocks["step"].iloc[0]
            joined = lambda column, kind: np.frombuffer(b"".join(column), kind)
            rows, ids = joined(blocks["row"], "<i8"), joined(blocks["vec_id"], "<i8")
            corners = (joined(blocks["cells"], "u1").reshape(len(rows), width) * step + low).T
            names, owners = joined(queries["row"], "<i8"), joined(queries["vec_id"], "<i8")
            asked = joined(queries["vector"], "<f8").reshape(len(names), width + 1)
            for at in range(0, len(names), QUERY_ROWS):
                some, least = asked[at:at + QUERY_ROWS, :-1], asked[at:at + QUERY_ROWS, -1]
                # Above its cell's corner a vector gains at most step - 1 in each direction that the query favours.
                highs = some @ corners + (np.maximum(some, 0).sum(axis=1) * (step - 1) + _slack(some, low, step))[:, None]
                highs[owners[at:at + QUERY_ROWS, None] == ids] = -np.inf
                for name, high, enough in zip(names[at:at + QUERY_ROWS], highs, least):
                    places = pick(high, enough)
                    places = places[high[places] > -np.inf]
                    found.append(pd.DataFrame({"query": name, "row": rows[places], "high": high[places]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "row": [], "high": []})

    keys = ["width", "part", "ask"]
    return stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(bound, "query long, row long, high double")


def _slack(queries: np.ndarray, low: float, step: float) -> np.ndarray:
    """More than floating point can lose in a bound."""
    return np.abs(queries).sum(axis=1) * (abs(low) + 256 * step) * 1e-12


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, levels: int = 64) -> DataFrame:
    """The k vectors with the highest inner product for every query: (query_id, rank, vec_id, score).

    Both tables have vec_id and vector, an array of integers; a query never finds its own id.
    Rows with a null id, vector or component take no part, nor do pairs of unlike length; vectors
    without components score 0. A repeated vector is found as often as it occurs. Ties go to the smaller id; with
    fewer than k other vectors, all are returned. Empty tables give an empty result. Other columns
    are ignored. ``levels``, at most 256, is the number of cells per component: more give closer bounds.
    """
    stored, asked = _numbered(vectors, "vectors"), _numbered(queries, "queries")
    cells = approximation_file(stored, levels)
    by_bound = Window.partitionBy("query").orderBy(F.col("high").desc(), "row")

    # The kth best upper bound, less the distance between both bounds, is a score that k vectors surely reach.
    best = scan_cells(cells, asked.withColumn("least", F.lit(0.0)),
                      lambda high, _: np.argpartition(-high, k - 1)[:k] if len(high) > k else np.arange(len(high)))
    kth = best.withColumn("n", F.row_number().over(by_bound)).where(F.col("n") <= k).groupBy("query").agg(
        F.min("high").alias("high"), F.count(F.lit(1)).alias("n"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, v: total + F.abs(v.cast("double")))
    sizes = keep(cells.select("width", "low", "step").distinct(), "cell-sizes")
    apart = size * (F.col("step") - 1 + (F.abs("low") + 256 * F.col("step")) * 4e-12)
    sure = F.when(F.col("n") == k, F.col("high") - apart).otherwise(float("-inf"))
    bounded = asked.join(beside(sizes), "width").join(kth.withColumnRenamed("query", "row"), "row").select(
        *asked.columns, sure.alias("least"))
    candidates = keep(scan_cells(cells, bounded, lambda high, least: np.flatnonzero(high >= least))
                      .withColumn("place", F.row_number().over(by_bound)), "candidates")

    def exact(some: DataFrame) -> DataFrame:
        product = F.aggregate(F.zip_with("vector", "asked", lambda a, b: a * b), F.lit(0).cast("long"), lambda total, v: total + v)
        return some.join(stored.select("row", "vec_id", "vector"), "row").join(
            asked.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")), "query").select(
            "query", "query_id", "vec_id", product.alias("score"))

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id"))
    first = keep(exact(candidates.where(F.col("place") <= 2 * k)), "first-scores")
    reached = first.withColumn("rank", rank).where(F.col("rank") == k).select("query", F.col("score").alias("reached"))
    rest = candidates.where(F.col("place") > 2 * k).join(reached, "query").where(F.col("high") >= F.col("reached"))
    return first.unionByName(exact(rest)).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
