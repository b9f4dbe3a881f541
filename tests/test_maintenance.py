"""Maintenance and quality jobs against reference SQL, plus planted violations and repeatability."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_views, sf_dir
from tourspark import session
from tourspark.operators import maintenance as mt
from tourspark.operators import quality as q
from tourspark.plans import maintenance as jobs
from tourspark.sources.layers import Changes
from tourspark.sources.tables import Tables

CASES = [
    (jobs.nightly_constraint_audit, q.NIGHTLY_CONSTRAINT_AUDIT_SQL),
    (jobs.status_list_check, q.STATUS_LIST_CHECK_SQL),
    (jobs.backfill_translations, mt.BACKFILL_TRANSLATIONS_SQL),
    (jobs.write_table, "SELECT * FROM payments"),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck_views(folder), sql)


def test_load_keeps_everything_on_clean_tables(spark):
    rows = {r.table_name: r for r in jobs.load_domain_tables(spark, sf_dir("sf0.001")).collect()}
    assert len(rows) == 8
    t = Tables(spark, sf_dir("sf0.001"))
    for name, r in rows.items():
        assert r.rows_read == t[name].count() and r.rows_quarantined == 0 and r.rows_kept == r.rows_read


def test_planted_violations_are_found(spark):
    t = Tables(spark, sf_dir("sf0.001"))
    bookings = t.bookings.unionByName(spark.createDataFrame(
        [(1, 1, 1, 0, 0, None, "weird"), (999999, 424242, 1, 2, 0, None, "Pending")], t.bookings.schema))
    customers = t.customers.unionByName(
        t.customers.limit(1).withColumn("customer_id", F.lit(10 ** 9)).withColumn("email", F.upper("email"))
        .withColumn("full_name", F.lit("x" * 101)))
    found = {(r.table_name, r.key_value, r.rule) for r in q.violations(
        {"bookings": bookings, "customers": customers, "schedules": t.schedules}).collect()}
    assert ("bookings", "1", "duplicate_key") in found
    assert ("bookings", "1", "not_null") in found
    assert ("bookings", "1", "status_check") in found
    assert ("bookings", "1", "party_warning") in found
    assert ("bookings", "999999", "fk") in found
    assert ("customers", str(10 ** 9), "email_unique") in found and ("customers", str(10 ** 9), "length") in found


def test_update_last_change_wins_and_sets_null(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id long, s string, n int")
    ch = spark.createDataFrame([(1, 5, "x", None), (1, 9, "y", 7), (3, 1, "z", 1), (2, 1, None, 3)],
                               "id long, seq long, s string, n int")
    got = {r.id: (r.s, r.n, r.changed) for r in mt.update_rows(df, ch, "id", "seq").collect()}
    assert got == {1: ("y", 7, True), 2: (None, 3, True)}


def test_replace_by_key_is_repeatable(spark):
    s = spark.createDataFrame([(1, 1, date(2026, 1, 1)), (2, 1, date(2026, 1, 1)), (3, 2, date(2026, 1, 2))],
                              "schedule_id long, package_id long, departure_date date")
    inc = spark.createDataFrame([(None, 1, date(2026, 1, 1))], s.schema)
    once = mt.replace_by_key(s, inc, ["package_id", "departure_date"], "schedule_id").drop("replaced")
    twice = mt.replace_by_key(once, inc, ["package_id", "departure_date"], "schedule_id").drop("replaced")
    assert sorted(r.schedule_id for r in once.collect()) == [3, 4]
    assert sorted((r.package_id, r.departure_date) for r in twice.collect()) == \
        sorted((r.package_id, r.departure_date) for r in once.collect())


def test_evolve_is_idempotent_and_translations_stable(spark):
    p = Tables(spark, sf_dir("sf0.001")).packages
    once = mt.evolve_table(p.drop("tour_name_en", "destination_en"), "packages")
    assert once.columns == p.columns
    assert mt.evolve_table(once, "packages").collect() == once.collect()
    first = mt.backfill_translations(p).drop("rule_no")
    assert sorted(mt.backfill_translations(first).drop("rule_no").collect()) == sorted(first.collect())


def test_query_views_runs_parameterised_sql(spark):
    out = jobs.query_views(spark, sf_dir("sf0.001"), "SELECT count(*) AS n FROM tickets WHERE num_adults >= :k",
                           {"k": 1})
    assert out.collect()[0].n > 0
    assert jobs.query_views(spark, sf_dir("sf0.001")).count() >= 0


def test_insert_rows_types_defaults_and_keys(spark):
    from datetime import datetime
    t = Tables(spark, sf_dir("sf0.001"))
    # Made-up admin form posts: every value arrives as text, blanks for empty fields.
    posts = spark.createDataFrame([(2, "7", "3", " 2 ", "", "", "PendingReview"), (1, "8", "4", "", "x", None, "")],
                                  "seq long, customer_id string, schedule_id string, num_adults string, "
                                  "num_children string, booking_date string, status string")
    now = datetime(2026, 5, 1)
    got = {r.seq: r for r in mt.insert_rows(t.bookings, "bookings", posts, now).collect()}
    top = t.bookings.agg(F.max("booking_id")).collect()[0][0]
    assert got[1].booking_id == top + 1 and got[2].booking_id == top + 2
    assert (got[2].num_adults, got[2].num_children, got[2].status) == (2, 0, "PendingReview")
    assert (got[1].num_adults, got[1].num_children, got[1].booking_date) == (1, 0, now)
    assert got[1].status == ""


def test_generic_preview(spark):
    df = spark.createDataFrame([(2, "", 0, False, "x" * 70), (1, None, 5, True, "ก" * 61)],
                               "id long, a string, n int, f boolean, long_text string")
    got = {r.id: r for r in mt.preview(df, "id").collect()}
    assert (got[2].a, got[2].n, got[2].f, len(got[2].long_text)) == ("—", "—", "—", 60)
    assert (got[1].a, got[1].n, got[1].f, got[1].long_text) == ("—", "5", "true", "ก" * 60)


def test_bulk_load_fills_keys_and_defaults(spark):
    from datetime import datetime
    import uuid
    from tourspark.session import shared_dir
    from tourspark.sources.tables import read_table
    # Made-up seed rows: two packages without keys, one schedule pointing at the first.
    packages = spark.createDataFrame([(1, "Tour A", "Songkhla", "1200"), (2, "Tour B", "Satun", "")],
                                     "seq long, package_name string, destination string, price_per_person string")
    schedules = spark.createDataFrame([(7, 1, "2026-04-05", "2026-04-05", "", None)],
                                      "schedule_id long, package_id long, departure_date string, return_date string, "
                                      "total_seats string, guide_id long")
    target = f"{shared_dir(spark)}/bulk-{uuid.uuid4().hex}"
    inv = {r.table_name: r.row_count for r in
           jobs.bulk_load(spark, {"packages": packages, "schedules": schedules}, datetime(2026, 5, 1), target).collect()}
    assert inv["packages"] == 2 and inv["schedules"] == 1 and inv["bookings"] == 0
    import glob
    folder = glob.glob(target.replace("file:", "") + "/snapshot-*")[0]
    p = {r.package_id: r for r in read_table(spark, folder, "packages").collect()}
    assert p[1].package_name == "Tour A" and str(p[2].price_per_person) == "0.00"
    assert p[1].created_date == datetime(2026, 5, 1)
    s = read_table(spark, folder, "schedules").collect()[0]
    assert (s.schedule_id, s.total_seats, s.departure_date.isoformat()) == (7, 20, "2026-04-05")


def test_delete_keeps_referenced_rows(spark):
    pk = spark.createDataFrame([(1,), (2,), (3,)], "package_id long")
    sc = spark.createDataFrame([(10, 2)], "schedule_id long, package_id long")
    keys = spark.createDataFrame([(2,), (3,), (3,), (9,)], "package_id long")
    out = mt.delete_rows(pk, keys, "package_id", [(sc, "package_id")])
    got = {r.package_id: (r.deleted, r.reason) for r in out.collect()}
    assert got == {2: (False, "referenced"), 3: (True, None)}
    left = Changes(pk.limit(0), gone=out.where("deleted")).on(pk, "package_id")
    assert sorted(r.package_id for r in left.collect()) == [1, 2]


def test_images_by_exact_name(spark):
    pk = spark.createDataFrame([(1, "Tour"), (2, "tour"), (3, "Tour"), (4, "Other ")],
                               "package_id long, package_name string")
    named = spark.createDataFrame([(3, "Tour", "/m/3.jpg"), (1, "Tour", "/m/1.jpg"), (4, "Other", "/m/4.jpg")],
                                  "package_id long, package_name string, image_url string")
    got = {r.package_id: (r.image_url, r.source) for r in
           mt.backfill_images(pk, mt.image_mapping_by_name(named), "/fb.jpg").collect()}
    assert got == {1: ("/m/1.jpg", "MAP"), 2: ("/fb.jpg", "FALLBACK"), 3: ("/m/1.jpg", "MAP"), 4: ("/fb.jpg", "FALLBACK")}


def test_insert_keeps_high_water_mark(spark):
    from datetime import datetime
    table = spark.createDataFrame([(1, 1, 1, 1, 0, None, "Pending")], Tables(spark, sf_dir("sf0.001")).bookings.schema)
    rows = spark.createDataFrame([(5, 1, 1, 2, 0)], "seq long, customer_id long, schedule_id long, num_adults int, "
                                                    "num_children int")
    got = mt.insert_rows(table, "bookings", rows, datetime(2026, 5, 1), last_id=40).collect()
    assert got[0].booking_id == 41


def test_small_tasks_hold_fewer_keys_and_leave_the_settings_alone(spark, monkeypatch):
    monkeypatch.setattr(session, "KEY_TASK_BYTES", 100_000)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)

    def most_keys():
        keys = spark.range(2_000_000, numPartitions=4).selectExpr("hash(id) AS id").groupBy("id").count()
        return keys.select(F.spark_partition_id().alias("task")).groupBy("task").count().agg(F.max("count")).first()[0]

    usual = most_keys()
    with session.small_tasks(spark):
        assert most_keys() < usual / 2
    assert spark.conf.get(key, None) == before


def test_audit_runs_in_small_tasks(spark, monkeypatch):
    sizes, write = [], jobs.write_snapshot
    monkeypatch.setattr(jobs, "write_snapshot", lambda *a, **k: (
        sizes.append(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")), write(*a, **k))[1])
    jobs.nightly_constraint_audit(spark, sf_dir("sf0.001"))
    assert sizes == [str(session.KEY_TASK_BYTES)]
