"""Intermediate tables and small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourspark.session import run_dir

# Words are runs of characters other than space and the five ASCII control spaces.
SPACES = r"[\x20\x09-\x0D]+"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks, and Spark knows the table's size when it
    chooses joins.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of a narrow table that may be sent to every task.
SMALL_ROWS = 1_000_000


def beside(table: DataFrame) -> DataFrame:
    """A narrow table as the other side of a join with whole texts: sent to every task if it is small.

    Texts then stay where they are; beyond the limit Spark shuffles both sides.
    """
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


def words_of(text: Column) -> Column:
    """All words of a text, in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it per array element."""
    return F.element_at(F.transform(F.array(value), use), 1)
