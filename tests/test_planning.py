"""Planning reports against reference SQL; searches, merged accounts and the staff feed on small rows made up for the tests."""

import random
from datetime import date, datetime, timedelta

import pytest

from tests.conftest import assert_same, duck_views, rows_of_spark, sf_dir
from tourspark.operators import attendance, people, planning, search
from tourspark.plans import live
from tourspark.plans import planning as jobs
from tourspark.sources.schemas import SPECS
from tourspark.sources.tables import Tables, read_table


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.seat_forecast, planning.SEAT_FORECAST_SQL), (jobs.monthly_sales, planning.MONTHLY_SALES_SQL),
                                     (jobs.guide_staffing_gaps, planning.STAFFING_GAPS_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_reference_sql(spark, sf, job, sql):
    assert_same(job(spark, sf_dir(sf)), duck_views(sf_dir(sf)), sql)


def test_forecast_without_earlier_sales_is_unknown(spark):
    t = Tables(spark, sf_dir("sf0.001"))
    rows = planning.seat_forecast(t.schedules, t.bookings.limit(0), date(2026, 5, 1), date(2025, 5, 1)).collect()
    assert rows and all(r.booked == 0 and r.share is None and r.forecast is None for r in rows)


def test_attendance_tells_no_shows_refused_and_wrong_days_apart(spark):
    day = date(2026, 2, 1)
    schedules = spark.createDataFrame([(1, day), (2, day), (3, date(2027, 1, 1))], "schedule_id long, departure_date date")
    bookings = spark.createDataFrame(
        [(10, 1, 2, 1, "Confirmed"), (11, 1, 1, 0, "approved "), (12, 1, 4, 0, "Pending"), (13, 3, 1, 0, "Confirmed")],
        "booking_id long, schedule_id long, num_adults int, num_children int, status string")
    scans = spark.createDataFrame([(10, day), (10, day), (11, day - timedelta(1)), (12, day), (99, None)], "booking_id long, scan_date date")
    rows = attendance.departure_attendance(scans, bookings, schedules, date(2026, 1, 1), date(2026, 12, 31)).orderBy("schedule_id").collect()
    assert [tuple(r) for r in rows] == [(1, day, 4, 3, [11], [12], 1, 1), (2, day, 0, 0, [], [], 0, 0)]
    assert [r.booking_id for r in attendance.unknown_scans(scans, bookings).collect()] == [99]


@pytest.mark.parametrize("most_sent", [search.MOST_SENT, 0])
def test_searches_equal_a_scan_per_term(spark, monkeypatch, most_sent):
    monkeypatch.setattr(search, "MOST_SENT", most_sent)
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abไท%_. ") for _ in range(n))
    names, tours = [word(rng.randint(0, 25)) for _ in range(40)], [word(rng.randint(0, 40)) for _ in range(8)]
    customers = spark.createDataFrame(list(enumerate(names)), "customer_id long, full_name string")
    packages = spark.createDataFrame([(i, t, None) for i, t in enumerate(tours)], "package_id long, package_name string, tour_name_en string")
    schedules = spark.createDataFrame([(i, i % 8) for i in range(20)], "schedule_id long, package_id long")
    booked = [(i * 7919, rng.randrange(41), rng.randrange(21)) for i in range(200)]  # some customers and schedules are unknown
    terms = ["", " ", None, "TC-", "00", "7919", "%", "_", "nothing", *[word(rng.randint(1, 14)) for _ in range(150)], *names[:5], *tours[:3]]
    got = search.answer_searches(spark.createDataFrame([(t,) for t in terms], "term string"),
                                 spark.createDataFrame(booked, "booking_id long, customer_id long, schedule_id long"),
                                 customers, schedules, packages).collect()
    plain = lambda text: "".join(text.lower().split())
    texts = {b: [f"tc-{b:06d}", plain(names[c]) if c < 40 else "", plain(tours[s % 8]) if s < 20 else ""] for b, c, s in booked}
    asked = [plain(t) for t in terms if t is not None]
    want = {t: [b for b, held in texts.items() if any(t in x for x in held)] for t in asked}
    assert {tuple(r) for r in got} == {(t, asked.count(t), len(bs), max(bs, default=None)) for t, bs in want.items()}
    assert len(got) == len(want)


def test_pieces_of_texts_stay_in_their_tasks(spark, tmp_path):
    spark.range(200).selectExpr("id", "repeat('abcdefgh', 30) || id AS text").write.parquet(f"{tmp_path}/texts")
    texts = spark.read.parquet(f"{tmp_path}/texts")
    terms = spark.range(300_000).selectExpr("cast(id AS string) AS term")
    plan = search.terms_in(texts, terms, "id", {6: 300_000})._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    sent = [i for i, line in enumerate(lines) if "BroadcastExchange" in line]
    below = [next((j for j in range(i + 1, len(lines)) if depth(lines[j]) <= depth(lines[i])), len(lines)) for i in sent]
    assert sent and not any("explode" in line for i, end in zip(sent, below) for line in lines[i:end])


def test_texts_are_cut_only_where_a_term_may_begin(spark):
    texts = spark.createDataFrame([(1, "tc-000123"), (1, "tc-000123"), (2, "12x12"), (3, ""), (4, None), (None, "123")], "id long, text string")
    terms = spark.createDataFrame([("123",), ("12",), ("2x",), ("ticketcode",)], "term string")
    wanted = terms.selectExpr("term", f"left(term, {search.PIECE}) AS piece")
    got = sorted((r.id or 0, r.piece) for r in search.pieces(texts, "id", wanted, {2: 2, 3: 1, 8: 1}).collect())
    assert got == [(0, "12"), (0, "123"), (1, "12"), (1, "12"), (1, "123"), (1, "123"), (2, "12"), (2, "12"), (2, "12x"), (2, "2x")]
    found = {r.id: sorted(r.terms) for r in search.terms_in(texts, terms, "id", {2: 2, 3: 1, 8: 1}).collect()}
    assert found == {None: ["12", "123"], 1: ["12", "123"], 2: ["12", "2x"]}
    assert search.terms_in(texts, terms.limit(0), "id", {}).collect() == []


def test_accounts_of_one_person_are_found_through_long_chains(spark):
    chain = [(i, f"a{i}@mail.example", None) for i in range(200)]
    odd = [(500, " X@Mail.example ", "ID: 12-34"), (501, "y@mail.example", "1234"), (502, "z@mail.example", " - "),
           (503, "w@mail.example", ""), (504, "v@mail.example", "x@mail.example")]
    customers = spark.createDataFrame(chain + odd, "customer_id long, email string, passport string")
    given = spark.createDataFrame([(i, f"A{i + 1}@mail.example", None) for i in range(199)] + [(900, "a1@mail.example", "1234")],
                                  customers.schema)
    person = {r.customer_id: r.person_id for r in people.same_person(customers, given).collect()}
    assert person == {**{i: 0 for i in range(200)}, 500: 500, 501: 500, 502: 502, 503: 503, 504: 504}


def test_merged_bookings_are_written_over_the_source(spark, tmp_path):
    folder = sf_dir("sf0.001")
    before = {r.booking_id: r.customer_id for r in read_table(spark, folder, "bookings").collect()}
    emails = read_table(spark, folder, "customers").orderBy("customer_id").limit(3).select("email", "customer_id").collect()
    given = spark.createDataFrame([(emails[2].customer_id, emails[0].email, None)], "customer_id long, email string, passport string")
    rows = {r.customer_id: r for r in jobs.merge_customers(spark, folder, given, str(tmp_path)).collect()}
    first, last = emails[0].customer_id, emails[2].customer_id
    assert (rows[last].person_id, rows[last].accounts) == (first, 2)
    assert rows[last].bookings == sum(c in (first, last) for c in before.values())
    after = {r.booking_id: r.customer_id for r in read_table(spark, str(next(tmp_path.glob("snapshot-*"))), "bookings").collect()}
    assert after == {b: first if c == last else c for b, c in before.items()}


def test_staff_changes_reach_audit_rows_that_came_before_them(spark, tmp_path):
    day = lambda n: datetime(2026, 1, 1) + timedelta(days=n)
    log = lambda i, who, n, kind=None: (i, "Bookings", "UPDATE", who, None, day(n), kind)
    put = lambda rows, schema, where: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / where))
    changes = "employee_id long, starts timestamp_ntz, name string, role string, is_active boolean"
    logs = SPECS["audit_logs"].schema

    def run():
        feed = spark.readStream.schema(changes).parquet(str(tmp_path / "changes"))
        return {r.log_id: (r.actor_name, r.actor_role, r.was_active) for r in live.stream_staff_actions(
            spark, str(tmp_path), feed, run=str(tmp_path / "run")).collect()}

    put([log(1, 7, 5), log(2, 7, 20), log(3, None, 5), log(4, 7, 20, "customer")], logs, "audit_logs.parquet")
    put([(8, day(0), "Mali", "Sales", True)], changes, "changes")
    unknown = {1: ("7", None, None), 2: ("7", None, None), 3: (None, None, None), 4: ("7", None, None)}
    assert run() == unknown
    put([(7, day(10), "Niran", "Manager", True)], changes, "changes")
    put([log(5, 8, 1)], logs, "audit_logs.parquet")
    assert run() == {**unknown, 2: ("Niran", "Manager", True), 5: ("Mali", "Sales", True)}
    put([(7, day(0), "Niran", "Trainee", False)], changes, "changes")  # an earlier change that comes last
    assert run() == {**unknown, 1: ("Niran", "Trainee", False), 2: ("Niran", "Manager", True), 5: ("Mali", "Sales", True)}
    assert run() == {**unknown, 1: ("Niran", "Trainee", False), 2: ("Niran", "Manager", True), 5: ("Mali", "Sales", True)}
