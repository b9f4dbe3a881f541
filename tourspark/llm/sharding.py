"""Sharding by histogram sort: near-equal bytes per shard after one exchange.

Rows are ordered by a 63-bit key made of the text's checksum and a hash of the id,
so equal texts lie together and a hot text can still be cut. The boundaries between
shards are found by counting: each round sums the exact bytes per cell of the key
space, only inside the cells that still hold a boundary, and looks there with finer
cells until every boundary is near enough to its place. Only cell sums reach the
driver, at most a fixed number per boundary and round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourspark.llm.store import keep

KEY_BITS = 63
# Each round looks at this many more bits of the key: 512 cells per open boundary.
ROUND_BITS = 9
# Rows that one task numbers.
SLICE_ROWS = 50_000


def splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which shards 1, 2, ... begin, each within ``tolerance`` of a shard's bytes, if keys allow.

    ``keyed`` has the columns key and size. Rows with equal keys are never parted.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    goals = {i: total * i / shards for i in range(1, shards)}
    found: dict[int, int] = {}
    # A boundary in search: its cell's prefix and the bytes before that cell.
    cells = {i: (0, 0) for i in goals}
    bits = 0
    while cells:
        step = min(ROUND_BITS, KEY_BITS - bits)
        bits += step
        inside = F.shiftright("key", KEY_BITS - bits + step).isin(sorted({c for c, _ in cells.values()}))
        sums = {r.cell: r.bytes for r in keyed.where(inside).groupBy(
            F.shiftright("key", KEY_BITS - bits).alias("cell")).agg(F.sum("size").alias("bytes")).collect()}
        for i, (prefix, before) in list(cells.items()):
            cell = prefix << step
            while cell < ((prefix + 1) << step) - 1 and before + sums.get(cell, 0) <= goals[i]:
                before += sums.get(cell, 0)
                cell += 1
            after = before + sums.get(cell, 0)
            near, at = min((abs(goals[i] - before), cell), (abs(after - goals[i]), cell + 1))
            if near <= tolerance * total / shards or bits == KEY_BITS:
                found[i] = min(at << (KEY_BITS - bits), 2 ** KEY_BITS - 1)
                del cells[i]
            else:
                cells[i] = (cell, before)
    return [found[i] for i in sorted(found)]


def shard_by_bytes(docs: DataFrame, shards: int = 24, row_overhead: int = 8, tolerance: float = 0.002) -> DataFrame:
    """Assign every row to one of ``shards`` shards of near-equal bytes.

    Takes doc_id and text; returns doc_id, size (UTF-8 bytes of the text plus
    ``row_overhead``), text_crc32, shard and slot, the row's place in its shard without
    gaps. A null text counts as no bytes. Equal texts share a shard unless a boundary
    must fall between them to keep the sizes equal. Rows equal in text and id are never
    parted. An empty table gives an empty result. Other columns are ignored.
    """
    content = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(content) + row_overhead).cast("long").alias("size"),
                       F.crc32(content.cast("binary")).alias("text_crc32"))
    id_hash = F.xxhash64("doc_id")
    key = F.shiftleft("text_crc32", 31).bitwiseOR(F.shiftrightunsigned(id_hash, 33))
    keyed = keep(rows.withColumn("key", key), "shard-keys")
    shard = F.lit(0)
    for start in splitters(keyed, shards, tolerance):
        shard = shard + (F.col("key") >= F.lit(start)).cast("int")
    slices = max(1, -(-keyed.count() // (shards * SLICE_ROWS)))
    placed = keyed.withColumn("shard", shard).withColumn("slice", F.pmod(F.xxhash64("doc_id", "size", F.lit(3)), F.lit(slices)))
    # Slices of a shard are numbered apart and moved behind the slices before them.
    before = Window.partitionBy("in_shard").orderBy("in_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(F.col("shard").alias("in_shard"), F.col("slice").alias("in_slice")).agg(F.count(F.lit(1)).alias("n"))
    offsets = keep(counts.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"), "shard-offsets")
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("key", "doc_id")) - 1
    return (placed.withColumn("place", place)
            .join(offsets, (F.col("shard") == F.col("in_shard")) & (F.col("slice") == F.col("in_slice")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot")))
