"""Stream state in tables: every micro-batch writes one snapshot over that of the one before.

A snapshot holds only the keys that its micro-batch changed, and change sets are merged in
levels, so the thousandth micro-batch reads hardly more than the tenth. A micro-batch that is
repeated after a failure finds its snapshot and finishes it; nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourspark.sources.tables import ResumableSnapshot
from tourspark.streaming.runner import exists, run_batches

# Keys per folder of a table that micro-batches look things up in.
RANGE = 1 << 20


class Lookup:
    """A stored table in folders by ranges of its key; a micro-batch reads only the ranges that it names."""

    def __init__(self, spark: SparkSession, df: DataFrame, key: str, path: str):
        self.key, self._range = key, F.floor(F.col(key) / RANGE)
        if not exists(spark, f"{path}/_SUCCESS"):
            (df.withColumn("_range", self._range).hint("rebalance", "_range").sortWithinPartitions("_range", key)
             .write.mode("append").partitionBy("_range").parquet(path))
        self._rows = spark.read.schema(df.schema.add("_range", "long")).parquet(path)

    def rows(self, keys: DataFrame) -> DataFrame:
        """The rows with these keys.  The driver receives the ranges they lie in, of which there are few."""
        ranges = [r[0] for r in keys.where(F.col(self.key).isNotNull()).select(self._range).distinct().collect()]
        return self._rows.where(F.col("_range").isin(ranges)).drop("_range").join(keys, self.key, "left_semi")


def run_over_snapshots(spark: SparkSession, stream: DataFrame, run: str, name: str, source: str,
                       start: dict[str, DataFrame], handle: Callable[[DataFrame, str, ResumableSnapshot], None]) -> str:
    """Run a stream whose micro-batches change tables; returns the snapshot that the last one left.

    ``start`` holds the tables as they are before the first micro-batch, over ``source``.
    ``handle(batch, before, snapshot)`` reads the snapshot ``before`` and writes the next one.
    """
    folder = lambda batch: f"{run}/snapshot-{batch}"
    first = ResumableSnapshot(spark, folder("start"), base=source)
    first.write(**start)

    def before(batch_id: int) -> str:
        return folder(batch_id - 1) if batch_id else first.folder

    run_batches(stream, f"{run}/checkpoint", f"{name}_{abs(hash(run))}", lambda batch, batch_id: handle(
        batch, before(batch_id), ResumableSnapshot(spark, folder(batch_id), base=before(batch_id))))
    done = 0
    while exists(spark, folder(done)):
        done += 1
    return before(done)
