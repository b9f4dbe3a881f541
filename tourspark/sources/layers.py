"""Tables kept in layers: a full copy and, above it, sets of changes.

A job that touches a few rows writes only these. Readers put the layers together by key: a
row counts unless a later layer changed or removed its key. No layer is ever written again,
so every earlier state of the table stays readable.

So that reading doesn't slow down with every commit, the nth change set also takes over those
just before it, as many as the largest power of two that divides n covers. A table of n
commits then has at most log2(n) + 1 layers, and each change is written as many times at most.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Marks the keys that a layer removes.
GONE = "_gone"


@dataclass(frozen=True)
class Layer:
    """Rows with a ``_gone`` column; of two layers the one with the higher depth is newer."""

    rows: DataFrame
    depth: int
    only_new: bool = False


@dataclass(frozen=True)
class Changes:
    """What a job changes in a table.

    ``rows`` take the place of all stored rows with their keys; ``gone`` holds the keys of rows to remove.  A
    column ``_gone`` in ``rows`` may mark keys to remove as well.
    With ``only_new`` no row has a key that is stored already, so readers need not look for older ones.
    """

    rows: DataFrame
    gone: DataFrame | None = None
    only_new: bool = False

    def marked(self, key: str) -> DataFrame:
        rows = self.rows if GONE in self.rows.columns else self.rows.withColumn(GONE, F.lit(False))
        if self.gone is None:
            return rows
        return rows.unionByName(self.gone.select(key).distinct().withColumn(GONE, F.lit(True)), allowMissingColumns=True)

    def on(self, table: DataFrame, key: str) -> DataFrame:
        """The table as it is with these changes."""
        return present([Layer(self.marked(key), 1, self.only_new), Layer(table.withColumn(GONE, F.lit(False)), 0)], key)

    def then(self, later: Changes, key: str) -> Changes:
        """These changes followed by others, as one set."""
        both = newest([Layer(later.marked(key), 1, later.only_new), Layer(self.marked(key), 0)], key)
        gone = None if self.gone is None and later.gone is None else both.where(F.col(GONE))
        return Changes(both.where(~F.col(GONE)).drop(GONE), gone, self.only_new and later.only_new)


def newest(layers: list[Layer], key: str) -> DataFrame:
    """The rows of all layers but those whose key a newer layer has; removed keys stay as marks.

    Only keys of change sets are compared, so the cost beyond one pass over the rows grows with the changes.
    """
    oldest = min(layer.depth for layer in layers)
    rows = functools.reduce(DataFrame.unionByName, [
        layer.rows.withColumn("_depth", F.lit(layer.depth)) for layer in layers])
    changed = [layer.rows.select(F.col(key).alias("_key"), F.lit(layer.depth).alias("_since"))
               for layer in layers if layer.depth > oldest and not layer.only_new]
    if changed:
        since = changed[0]
        if len(changed) > 1:
            since = functools.reduce(DataFrame.unionByName, changed).groupBy("_key").agg(F.max("_since").alias("_since"))
        rows = rows.join(since, (F.col(key) == F.col("_key")) & (F.col("_depth") < F.col("_since")), "left_anti")
    return rows.drop("_depth")


def present(layers: list[Layer], key: str) -> DataFrame:
    """The rows that are there once all layers count."""
    return newest(layers, key).where(~F.col(GONE)).drop(GONE)


def taken_over(commit: int) -> int:
    """The last commit that the change set of ``commit`` builds on; it holds all changes after that one."""
    return commit & (commit - 1)
