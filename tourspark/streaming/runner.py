"""Stream sources, sinks and running a stream to completion.

Streams read a table's folder as an append-only file source, so every new
Parquet file is a new batch of rows.  Sinks are exactly-once in effect: append streams use
the checkpointed file sink; aggregate streams append each micro-batch's updated
rows under ``batch=<id>``.  A micro-batch replayed after a failure recomputes
exactly the same rows (from the same state version), so readers drop the
repeated copies; nothing already written is ever deleted or overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourspark.sources.schemas import SPECS
from tourspark.sources.tables import table_path


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Make sure per-key processors can keep state: they need the RocksDB state store.

    An unset provider is set to RocksDB; another provider named by the session is an error.
    """
    current = spark.conf.get(_PROVIDER_KEY, None)
    if current is None:
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
    elif current != ROCKSDB_PROVIDER:
        raise ValueError(f"per-key streaming state needs {_PROVIDER_KEY}={ROCKSDB_PROVIDER}, not {current}")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only stream of one table: a folder of Parquet files, or a single ``<name>.parquet`` file."""
    reader = spark.readStream.schema(SPECS[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(source, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)


def run_append(df: DataFrame, sink: str, checkpoint: str, name: str) -> None:
    """Run an append stream into a Parquet file sink until all available input is processed."""
    q = (df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .queryName(name).trigger(availableNow=True).start())
    q.awaitTermination()


def run_updates(df: DataFrame, sink: str, checkpoint: str, name: str, finish=None) -> None:
    """Run an aggregate stream in update mode; each micro-batch's changed rows go to ``sink/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("append").parquet(f"{sink}/batch={batch_id}")

    q = (df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
         .queryName(name).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_rows(spark: SparkSession, sink: str, key: list[str], schema) -> DataFrame:
    """The newest version of each keyed row written by :func:`run_updates` (replayed copies are identical)."""
    try:
        with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        rows = spark.read.schema(with_batch).parquet(sink)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return newest(rows, key)


def newest(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per key the row of the latest micro-batch, without its ``batch``."""
    cols = [c for c in rows.columns if c not in key and c != "batch"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def run_batches(df: DataFrame, checkpoint: str, name: str, handle) -> None:
    """Run a stream whose micro-batches are handled by ``handle(batch_df, batch_id)``.

    A batch is replayed after a failure, so ``handle`` appends under ``.../batch=<id>``
    and readers drop the identical copies a replay adds.
    """
    q = (df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .queryName(name).trigger(availableNow=True).start())
    q.awaitTermination()


def written_before(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """Rows that earlier micro-batches wrote under ``folder``, with their ``batch``; a replayed micro-batch
    doesn't see its own earlier attempt."""
    typed = T._parse_datatype_string(schema + ", batch long")
    rows = spark.read.schema(typed).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], typed)
    return rows.where(F.col("batch") < batch_id)


def running_total(spark: SparkSession, folder: str, batch_id: int) -> int:
    """The running total recorded by the previous micro-batch (0 before the first)."""
    if batch_id == 0:
        return 0
    prev = f"{folder}/batch={batch_id - 1}"
    try:
        row = spark.read.parquet(prev).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return running_total(spark, folder, batch_id - 1)
        raise
    return int(row[0]["total"]) if row else 0


def record_total(spark: SparkSession, folder: str, batch_id: int, total: int) -> None:
    """Record a micro-batch's running total (a replay appends an identical row)."""
    spark.createDataFrame([(batch_id, total)], "batch_id long, total long").coalesce(1).write.mode(
        "append").parquet(f"{folder}/batch={batch_id}")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a completed copy is already there; return what is stored.

    A restarted stream thus keeps the static inputs its state was built on.  An
    interrupted earlier write leaves only uncommitted temporary files, which the
    new write and all readers ignore.
    """
    if not exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("append").parquet(path)
    return spark.read.parquet(path)
