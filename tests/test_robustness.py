"""Results do not depend on partitioning; the validated load quarantines planted bad rows;
concurrent snapshot writes publish every table; streams pick a state store they can use."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark, sf_dir
from tourspark.plans import maintenance
from tourspark.session import shared_dir
from tourspark.sources.tables import Tables, concurrently, read_snapshot, write_snapshots
from tourspark.streaming.runner import ROCKSDB_PROVIDER, use_rocksdb_state


def test_load_quarantines_planted_rows(spark):
    """A copy of the sf0.001 tables with bad rows added: each is quarantined, its children kept."""
    t = Tables(spark, sf_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="load-src-", dir="/tmp")
    planted = {
        # A customer without email and a repeated customer key.
        "customers": t.customers.unionByName(t.customers.limit(1).withColumn("email", F.lit(None).cast("string")))
        .unionByName(t.customers.limit(1).withColumn("email", F.lit("other@x.example"))),
        # A booking with an unknown status, one pointing at no schedule, and a case variant that is fine.
        "bookings": t.bookings.unionByName(spark.createDataFrame(
            [(10 ** 9, 1, 1, 1, 0, None, "Refunded"), (10 ** 9 + 1, 1, 424242, 1, 0, None, "Pending"),
             (10 ** 9 + 2, 1, 1, 1, 0, None, "cancelled  ")], t.bookings.schema)
            .withColumn("booking_date", F.to_timestamp(F.lit("2026-01-01")).cast("timestamp_ntz"))),
    }
    for name in ["customers", "employees", "guides", "packages", "schedules", "bookings", "payments", "audit_logs"]:
        planted.get(name, t[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    target = f"{shared_dir(spark)}/load-{uuid.uuid4().hex}"
    rows = {r.table_name: r for r in maintenance.load_domain_tables(spark, folder, target).collect()}
    assert rows["customers"].rows_quarantined == 3      # the NULL email row and both copies of the repeated key
    assert rows["bookings"].rows_quarantined == 2       # unknown status, unknown schedule
    assert rows["schedules"].rows_quarantined == 0 and rows["payments"].rows_quarantined == 0
    import glob
    snap = glob.glob(target.replace("file:", "") + "/snapshot-*")[0]
    kept = spark.read.parquet(f"{snap}/bookings.parquet")
    assert kept.where(F.col("booking_id") == 10 ** 9 + 2).collect()[0].status == "Cancelled"
    assert set(r.status for r in kept.select("status").distinct().collect()) <= {
        "Pending", "PendingReview", "Approved", "Confirmed", "Cancelled", "PayLater"}


def test_concurrent_snapshot_writes_publish_every_table(spark):
    t = Tables(spark, sf_dir("sf0.001"))
    target = os.path.join(shared_dir(spark), f"concurrent-{uuid.uuid4().hex}")
    tables = {name: t[name] for name in ["customers", "packages", "schedules", "bookings", "payments"]}
    folder = write_snapshots(tables, target, sort_by={"bookings": ["booking_id"]})
    for name, df in tables.items():
        assert rows_of_spark(read_snapshot(spark, folder, name)) == rows_of_spark(df)


def test_concurrent_calls_raise_the_first_failure_after_all_finish():
    done = []

    def ok(i):
        done.append(i)
        return i

    def fail():
        raise ValueError("planted failure")
    with pytest.raises(ValueError, match="planted failure"):
        concurrently([lambda: ok(1), fail, lambda: ok(2), lambda: ok(3)], parallel=2)
    assert sorted(done) == [1, 2, 3]
    assert concurrently([lambda: ok(4), lambda: ok(5)]) == [4, 5]


def test_state_store_choice(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        use_rocksdb_state(spark)
        assert spark.conf.get(key) == ROCKSDB_PROVIDER
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
        with pytest.raises(ValueError, match="RocksDB"):
            use_rocksdb_state(spark)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
