"""Positions (1, 2, 3, ...) over large or skewed inputs without a single-task window.

A plain ``row_number()`` over an unpartitioned window, or over a partition that
holds a third of the table, runs in one task.  These helpers split the order
into buckets that respect it, count rows per bucket (a partial aggregation),
turn the counts into offsets over the small bucket table, and number rows only
within each bucket.  Position = rows in earlier buckets + row number in bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourspark.session import run_dir

# Width of an id or seq bucket: bounds the rows any one window task numbers.
DEFAULT_WIDTH = 1 << 16


def global_position(df: DataFrame, order: list[Column], bucket: Column, bucket_desc: bool = False,
                    name: str = "position") -> DataFrame:
    """Number all rows of ``df`` by ``order``.

    ``bucket`` must be monotone with ``order``: every row of a lower bucket (or a
    higher one when ``bucket_desc``) sorts before every row of the next bucket.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    border = F.col("_bucket").desc() if bucket_desc else F.col("_bucket").asc()
    before = Window.orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order)
    return (b.join(offsets, "_bucket")
            .withColumn(name, F.col("_offset") + F.row_number().over(within))
            .drop("_bucket", "_offset"))


def position_within(df: DataFrame, partition: list[str], order_col: str, descending: bool = False,
                    width: int = DEFAULT_WIDTH, name: str = "position") -> DataFrame:
    """Number rows within each ``partition`` group by a unique integer ``order_col``.

    A hot group is split into buckets of ``width`` consecutive ``order_col`` values.
    """
    b = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(width)))
    counts = b.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    border = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = Window.partitionBy(*partition).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    oc = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = Window.partitionBy(*partition, "_bucket").orderBy(oc)
    return (b.join(offsets, [*partition, "_bucket"])
            .withColumn(name, F.col("_offset") + F.row_number().over(within))
            .drop("_bucket", "_offset"))


def seq_rank(df: DataFrame, seq: str = "seq", name: str = "rank", width: int = DEFAULT_WIDTH) -> DataFrame:
    """1-based rank of each row by a unique ``seq``, independent of file layout and partitioning."""
    return global_position(df, [F.col(seq).asc()], F.floor(F.col(seq) / F.lit(width)), name=name)


def balanced_position(df: DataFrame, order_cols: list[str], descending: bool = False, name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Number rows by ``order_cols`` (the last one unique), however often one leading value occurs.

    The rows are range-partitioned, sorted and written once to the shared folder, each with its
    place within its partition; a position is that place plus the rows of earlier partitions.
    Whatever computes ``df`` thus runs once, and only the row count of each partition is summed
    in one task.  ``partitions`` defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The generated id holds the partition number above 33 bits and the row's place in it below them.
    placed = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    path = f"{run_dir(spark, 'ordered_rows')}/rows"
    placed.write.parquet(path)
    rows = spark.read.schema(placed.schema).parquet(path).withColumn("_part", F.shiftright("_place", 33))
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.join(offsets, "_part").withColumn(name, F.col("_offset") + place + 1)
            .drop("_part", "_place", "_offset"))
