"""Typed scans of domain tables and snapshot writes.

A *source* is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Scans always use the
declared schema, so no footer is read to infer types and a file whose types
drift fails loudly instead of changing a report.

Jobs write to new *snapshot* folders. A snapshot that names an earlier source as its base
holds only the tables that differ from it, and of these only the changed rows where the job
gives :class:`Changes`; it is read like any other source.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourspark.session import join_after_union
from tourspark.sources.layers import GONE, Changes, Layer, newest, present, taken_over
from tourspark.sources.schemas import SPECS


class MissingTableError(LookupError):
    """A requested table does not exist in the source."""

    def __init__(self, name: str, source: str):
        super().__init__(f"table {name!r} not found in {source}")
        self.name = name
        self.source = source


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class StoredLayer:
    """A change set on storage: the commit that wrote it and the folder of the state it builds on."""

    path: str
    folder: str
    commit: int
    base: str
    only_new: bool


def _file(spark: SparkSession, path: str):
    """The file system of a path and the path itself, as Hadoop objects."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _read_note(spark: SparkSession, path: str) -> list[str] | None:
    fs, file = _file(spark, path)
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        return stream.readUTF().split("\n")
    finally:
        stream.close()


def _write_note(spark: SparkSession, path: str, *lines: object) -> None:
    """A small file of lines; one that is there already says the same and stays."""
    fs, file = _file(spark, path)
    if not fs.exists(file):
        stream = fs.create(file, False)
        stream.writeUTF("\n".join(map(str, lines)))
        stream.close()


def _stored(spark: SparkSession, source: str, name: str) -> tuple[list[StoredLayer], str]:
    """The change sets of a table, newest first, and the folder of the full copy below them.

    A snapshot without the table takes it from its base. One that a stopped job left without
    a complete copy has none, rather than the older one of its base.
    """
    layers, folder = [], source.rstrip("/")
    while True:
        note = _read_note(spark, f"{folder}/_{name}.layer")
        if note:
            # A note that names the rows was written after them.
            path = note[3] if len(note) > 3 else _attempts(spark, folder, f"{name}.changes")[0]
            if path is None:
                raise MissingTableError(name, folder)
            layers.append(StoredLayer(path, folder, int(note[0]), note[1], note[2] == "only_new"))
            folder = note[1]
            continue
        base = _read_note(spark, f"{folder}/_base")
        if base is None or _file_exists(spark, table_path(folder, name)):
            return layers, folder
        folder = base[0]


def _file_exists(spark: SparkSession, path: str) -> bool:
    fs, file = _file(spark, path)
    return fs.exists(file)


def _layer_rows(spark: SparkSession, layer: StoredLayer, schema: T.StructType) -> Layer:
    marked = T.StructType([f for f in schema.fields if f.name != GONE] + [T.StructField(GONE, T.BooleanType())])
    return Layer(spark.read.schema(marked).parquet(layer.path), layer.commit, layer.only_new)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; unknown names and missing files raise MissingTableError."""
    join_after_union(spark)
    layers, folder = _stored(spark, source, name)
    spec = SPECS.get(name)
    reader = spark.read if spec is None else spark.read.schema(spec.schema)
    path = (_attempts(spark, folder, name)[0] if folder != source.rstrip("/") else None) or table_path(folder, name)
    try:
        full = reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise MissingTableError(name, source) from None
        raise
    return _on_top(spark, full, layers, name) if layers else full


def _on_top(spark: SparkSession, full: DataFrame, layers: list[StoredLayer], name: str) -> DataFrame:
    stored = [_layer_rows(spark, layer, full.schema) for layer in layers]
    return present([*stored, Layer(full.withColumn(GONE, F.lit(False)), 0)], SPECS[name].key)


def changed_rows(spark: SparkSession, source: str, name: str, schema: T.StructType) -> DataFrame | None:
    """The newest row of every key that any commit changed or removed, marked by ``_gone``; None before the first commit.

    ``schema`` may name columns that the jobs wrote beside those of the table. The full copy isn't read.
    """
    layers, _ = _stored(spark, source, name)
    return newest([_layer_rows(spark, layer, schema) for layer in layers], SPECS[name].key) if layers else None


class Tables:
    """Lazy, cached access to the tables of one source: ``Tables(spark, src).bookings``."""

    def __init__(self, spark: SparkSession, source: str, **overrides: DataFrame):
        self.spark = spark
        self.source = source
        self._frames: dict[str, DataFrame] = dict(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            frames[name] = read_table(self.spark, self.source, name)
        return frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame | Changes) -> "Tables":
        """A view of the same source with some tables replaced by new states, or changed."""
        merged = dict(self._frames)
        merged.update({name: new.on(self[name], SPECS[name].key) if isinstance(new, Changes) else new
                       for name, new in frames.items()})
        return Tables(self.spark, self.source, **merged)


def _changes_to_write(spark: SparkSession, folder: str, base: str, name: str, changes: Changes) -> DataFrame:
    """The rows of a new change set of a table over ``base``, after noting in ``folder`` what they build on."""
    key, (layers, full) = SPECS[name].key, _stored(spark, base, name)
    commit = layers[0].commit + 1 if layers else 1
    joined = [layer for layer in layers if layer.commit > taken_over(commit)]
    rows, only_new = changes.marked(key), changes.only_new and all(layer.only_new for layer in joined)
    if joined:
        rows = newest([Layer(rows, commit, changes.only_new), *[_layer_rows(spark, layer, rows.schema) for layer in joined]], key)
    below = layers[len(joined)].folder if len(joined) < len(layers) else full
    _write_note(spark, f"{folder}/_{name}.layer", commit, _qualified(spark, below), "only_new" if only_new else "changed")
    # A few changed rows of a large table would else leave a file per task.
    return rows.hint("rebalance")


def _qualified(spark: SparkSession, folder: str) -> str:
    fs, path = _file(spark, folder)
    return fs.makeQualified(path).toString()


def _continue(spark: SparkSession, folder: str, base: str | None) -> None:
    """Note the source that a snapshot continues."""
    if base is not None:
        _write_note(spark, f"{folder}/_base", _qualified(spark, base))


def _write(spark: SparkSession, folder: str, name: str, content: DataFrame | Changes, base: str | None,
           sort_by: list[str] | None = None, path: str | None = None) -> None:
    """Write a table, or what changes in it over ``base``, into a snapshot folder."""
    _continue(spark, folder, base)
    if isinstance(content, Changes):
        content, sort_by = _changes_to_write(spark, folder, base, name, content), [SPECS[name].key]
        path = path or table_path(folder, f"{name}.changes")
    if sort_by:
        content = content.sortWithinPartitions(*sort_by)
    content.write.mode("errorifexists").parquet(path or table_path(folder, name))


def write_snapshot(df: DataFrame | Changes, target_root: str, name: str, snapshot_id: str | None = None,
                   sort_by: list[str] | None = None, base: str | None = None) -> str:
    """Write ``df`` as table ``name`` of a brand-new snapshot folder and return that folder.

    The data goes to ``<target_root>/snapshot-<id>/<name>.parquet``; a snapshot is
    never written twice, so a failed or interrupted write leaves every earlier
    snapshot intact and readable.  Parquet's job commit only publishes the
    ``_SUCCESS`` marker when all tasks have finished, and readers of the snapshot
    go through :func:`read_snapshot`, which checks that marker.

    ``sort_by`` sorts rows within each file (no shuffle), so Parquet min/max
    statistics let key lookups skip most row groups.

    ``base`` is the source that the snapshot continues: tables that aren't written are read from
    there, and of a table given as :class:`Changes` only these are written.
    """
    snapshot_id = snapshot_id or uuid.uuid4().hex
    folder = f"{target_root.rstrip('/')}/snapshot-{snapshot_id}"
    spark = (df.rows if isinstance(df, Changes) else df).sparkSession
    _write(spark, folder, name, df, base, sort_by)
    return folder


# Spark jobs a multi-table write submits at once.
PARALLEL_WRITES = 4


def concurrently(calls: list[Callable[[], object]], parallel: int = PARALLEL_WRITES) -> list:
    """Run independent calls that each submit Spark jobs from their own driver thread; return their results.

    Spark schedules the jobs side by side, so small outputs use the cores a large
    one leaves idle.  The first failure is raised after all calls have finished.
    """
    if len(calls) <= 1:
        return [c() for c in calls]
    with ThreadPoolExecutor(max_workers=min(parallel, len(calls))) as pool:
        futures = [pool.submit(c) for c in calls]
        return [f.result() for f in futures]


def write_snapshots(tables: dict[str, DataFrame | Changes], target_root: str, snapshot_id: str | None = None,
                    sort_by: dict[str, list[str]] | None = None, base: str | None = None) -> str:
    """Write tables that do not read each other's output into one snapshot, as concurrent jobs.

    Returns the snapshot folder, as :func:`write_snapshot` does.
    """
    snapshot_id = snapshot_id or uuid.uuid4().hex
    folder, order = f"{target_root.rstrip('/')}/snapshot-{snapshot_id}", sort_by or {}
    for content in list(tables.values())[:1]:
        _continue((content.rows if isinstance(content, Changes) else content).sparkSession, folder, base)
    concurrently([lambda df=df, name=name: write_snapshot(df, target_root, name, snapshot_id, order.get(name), base)
                  for name, df in tables.items()])
    return folder


def write_commits(rows: DataFrame, target_root: str, name: str, commits: list[str], base: str) -> list[str]:
    """Write many commits of a table in one pass, as if each had been written on its own; returns their snapshot folders.

    ``rows`` holds one row per key and commit that changes it: the columns of the table, ``_gone``, and
    ``_commit``, the place in ``commits`` from 1.  A commit is there once its note is, which comes after all rows.
    """
    spark, key = rows.sparkSession, SPECS[name].key
    layers, full = _stored(spark, base, name)
    first = layers[0].commit if layers else 0
    last = first + len(commits)
    lowest = min((taken_over(c) for c in range(first + 1, last + 1)), default=first)
    schema = T.StructType([f for f in rows.schema.fields if f.name != "_commit"])
    all_rows = rows.withColumn("_commit", F.col("_commit") + first)
    for layer in layers:
        if layer.commit > lowest:
            all_rows = all_rows.unionByName(_layer_rows(spark, layer, schema).rows.withColumn("_commit", F.lit(layer.commit)))
    # Every later commit whose change set takes this one over gets a copy.
    sets = F.filter(F.sequence(F.greatest(F.col("_commit"), F.lit(first + 1)), F.lit(last)),
                    lambda c: c.bitwiseAND(c - 1) < F.col("_commit"))
    cols = [f.name for f in schema.fields if f.name != key]
    written = (all_rows.withColumn("_set", F.explode(sets)).groupBy("_set", key)
               .agg(F.max_by(F.struct(*cols), "_commit").alias("_row")).select("_set", key, *[F.col(f"_row.{c}").alias(c) for c in cols]))
    path = f"{target_root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    written.hint("rebalance", "_set").sortWithinPartitions("_set", key).write.partitionBy("_set").parquet(path)
    folders = {0: full, **{layer.commit: layer.folder for layer in layers}}
    for number, commit in enumerate(commits, first + 1):
        folder = folders[number] = f"{target_root.rstrip('/')}/snapshot-{commit}"
        below = folders[max(c for c in folders if c <= taken_over(number))]
        if _file_exists(spark, f"{path}/_set={number}"):
            _continue(spark, folder, base)
            _write_note(spark, f"{folder}/_{name}.layer", number, _qualified(spark, below), "changed", _qualified(spark, f"{path}/_set={number}"))
        else:  # nothing changed
            _continue(spark, folder, folders[number - 1] if number > first + 1 else base)
    return [folders[number] for number in range(first + 1, last + 1)]


def _attempts(spark: SparkSession, folder: str, name: str) -> tuple[str | None, str]:
    """Where the completed copy of a snapshot's table lies (None if there is none), and where the next attempt may write.

    Spark leaves the ``_SUCCESS`` marker once all tasks have committed; what a stopped write left has none.
    """
    attempt = 0
    while True:
        path = table_path(folder, f"{name}.retry{attempt}" if attempt else name)
        if _file_exists(spark, f"{path}/_SUCCESS"):
            return path, path
        if not _file_exists(spark, path):
            return None, path
        attempt += 1


def read_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a completely written table of a snapshot, or one that it takes from its base."""
    layers, below = _stored(spark, folder, name)
    if below != folder.rstrip("/"):
        return read_table(spark, folder, name)
    path, _ = _attempts(spark, folder, name)
    if path is None:
        raise MissingTableError(name, folder)
    spec = SPECS.get(name)
    reader = spark.read if spec is None else spark.read.schema(spec.schema)
    return reader.parquet(path)


class ResumableSnapshot:
    """One snapshot folder that a job writes in several steps, and in which a stopped run can go on.

    A table is finished once its write has committed.  :meth:`write` skips finished tables, so a job
    that is started again over the same folder does only what was missing.  What a stopped
    write left is neither read nor removed: the next attempt writes beside it.  ``on_written``
    is called with the name of each table written, for example to log progress.  ``base`` is the source
    that the snapshot continues, as in :func:`write_snapshot`.
    """

    def __init__(self, spark: SparkSession, folder: str, on_written: Callable[[str], None] | None = None,
                 base: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.on_written = on_written
        self.base = base

    def write(self, **tables: DataFrame | Changes) -> None:
        """Write those of ``tables`` that are not finished yet, side by side."""
        def put(name: str, content: DataFrame | Changes, path: str) -> None:
            _write(self.spark, self.folder, name, content, self.base, path=path)
            if self.on_written:
                self.on_written(name)

        _continue(self.spark, self.folder, self.base)
        found = {name: _attempts(self.spark, self.folder, f"{name}.changes" if isinstance(content, Changes) else name)
                 for name, content in tables.items()}
        concurrently([lambda name=name, path=path: put(name, tables[name], path)
                      for name, (done, path) in found.items() if done is None])

    def read(self, name: str) -> DataFrame:
        return read_snapshot(self.spark, self.folder, name)


def table_inventory(spark: SparkSession, source: str, names: list[str]) -> DataFrame:
    """Per table: stored column order, row count, empty flag and key column (the first column).

    Row counts come from Parquet footers; each table contributes one aggregate row.
    """
    parts = []
    for name in names:
        stored = spark.read.parquet(table_path(source, name))
        cols = stored.columns
        parts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.array(*[F.lit(c) for c in cols]).alias("columns"), "row_count",
            (F.col("row_count") == 0).alias("is_empty"), F.lit(cols[0] if cols else None).cast("string")
            .alias("key_column")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
