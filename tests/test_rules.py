"""Hand-worked cases for the report rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeledger import schemas
from routeledger.functions import completion_percent, parse_service_date, unit_from_label
from routeledger.operators import completion, damage, enrich, incidents, plan_fact

D = dt.date
PREPARED = T.StructType([
    T.StructField("trip_id", T.LongType()), T.StructField("route", T.StringType()),
    T.StructField("trip_date", T.DateType()), T.StructField("reason", T.StringType()),
    T.StructField("direction", T.StringType()), T.StructField("planned_start", T.StringType()),
    T.StructField("duty", T.StringType()), T.StructField("distance_km", T.DecimalType(8, 3)),
    T.StructField("capacity", T.IntegerType()), T.StructField("rate", T.DecimalType(8, 4)),
    T.StructField("fleet_unit", T.StringType()), T.StructField("site", T.StringType()),
    T.StructField("month", T.DateType())])


def _prep(spark, rows):
    return spark.createDataFrame(rows, PREPARED)


def _trip(i, reason, direction, km, start="06:00", day=D(2025, 1, 10), unit="1", site="North", route="A"):
    return (i, route, day, reason, direction, start, "1", Decimal(km), 80, Decimal("0.5"), unit, site, D(2025, 1, 1))


@pytest.fixture
def worked_day(spark):
    # one route and day: outbound 10 km with three planned trips, inbound 12 km with two failed trips
    return _prep(spark, [
        _trip(1, None, "от НП", "10"), _trip(2, None, "от НП", "10"), _trip(3, "Сход", "от НП", "10"),
        _trip(4, "Сход", "от КП", "12"), _trip(5, "Сход", "от КП", "12")])


def test_daily_totals_skip_groups_without_completed_trips(worked_day):
    row = plan_fact.daily_totals(worked_day).first()
    assert (row.plan_trips, row.fact_trips, row.delta_trips) == (5, 2, 1)
    assert (row.plan_km, row.fact_km, row.delta_km) == (54.0, 20.0, 10.0)
    assert (row.plan_cost, row.fact_cost, row.delta_cost) == (2160.0, 800.0, 400.0)
    assert row.max_damage == pytest.approx(1404.0)


def test_daily_totals_counting_unserved_groups(worked_day):
    row = plan_fact.daily_totals(worked_day, count_unserved=True).first()
    assert (row.plan_trips, row.fact_trips, row.delta_trips) == (5, 2, 3)
    assert (row.delta_km, row.delta_cost) == (34.0, 1360.0)
    assert row.max_damage == pytest.approx(4373.6)


def test_report_rows_recount_per_site(spark):
    rows = _prep(spark, [_trip(1, None, "НП", "10", site="North"), _trip(2, "Сход", "НП", "10", site="South"),
                         _trip(3, None, "НП", "10", site=None)])
    got = {r.scope: r for r in plan_fact.daily_report_rows(rows).collect()}
    assert set(got) == {"all", "North", "South"}
    assert got["all"].plan_trips == 3 and got["all"].fact_trips == 2
    assert got["South"].fact_trips == 0 and got["South"].delta_trips == 0  # fact null within the site


def test_asof_distance_versions(spark):
    dist = spark.createDataFrame([
        (1, "R", "01.01.2025", Decimal("10"), Decimal("12")), (2, "R", "10.01.2025", Decimal("11"), Decimal("13")),
        (3, "R", "10.01.2025", Decimal("99"), Decimal("99")), (4, "R", "20.01.2025", None, Decimal("14")),
        (5, "R", "нет данных", Decimal("1"), Decimal("1"))], schemas.ROUTE_DISTANCES)
    trips = spark.createDataFrame([
        (1, "R", D(2024, 12, 31), "НП"), (2, "R", D(2025, 1, 9), "Прямое"), (3, "R", D(2025, 1, 10), "от НП"),
        (4, "R", D(2025, 1, 10), "Обратное"), (5, "R", D(2025, 1, 10), None), (6, "R", D(2025, 1, 21), "НП"),
        (7, "R", D(2025, 1, 10), " от НП")], "trip_id long, route string, trip_date date, direction string")
    got = {r.trip_id: r.distance_km for r in enrich.with_asof_distance(trips, dist).collect()}
    assert got == {1: None, 2: Decimal("10.000"), 3: Decimal("11.000"), 4: Decimal("13.000"), 5: None, 6: None,
                   7: Decimal("13.000")}


def test_capacity_last_row_wins_and_rate_matching(spark):
    caps = spark.createDataFrame([(1, "R", 60), (2, "R", 80), (3, "Q", 50), (4, "Q", None)], schemas.ROUTE_CAPACITIES)
    assert {r.route: r.capacity for r in enrich.route_capacity(caps).collect()} == {"R": 80, "Q": None}
    rates = spark.createDataFrame([("3л", Decimal("1.5")), ("7", Decimal("2")), ("7", Decimal("2"))],
                                  "route string, rate_20250101_20250331 decimal(8,4)")
    trips = spark.createDataFrame([(1, "3Л", D(2025, 1, 5)), (2, "3л", D(2025, 1, 5)), (3, "7", D(2025, 2, 1)),
                                   (4, "7", D(2025, 4, 1))], "trip_id long, route string, trip_date date")
    got = sorted((r.trip_id, r.rate) for r in enrich.with_period_rate(trips, rates).collect())
    assert got == [(1, Decimal("1.5000")), (2, None), (3, Decimal("2.0000")), (3, Decimal("2.0000")),
                   (4, None), (4, None)]


def test_roster_duty_match_and_fallback(spark):
    roster = spark.createDataFrame([
        (1, "R", D(2025, 1, 1), None, "Колонна № 1", "North"),
        (2, "R", D(2025, 1, 1), ["3", "4"], "Колонна № 2", "South"),
        (3, "R", D(2025, 1, 1), ["04", "5", "12а"], "Колонна № 3", None)], schemas.DUTY_ROSTER)
    trips = spark.createDataFrame([(1, "R", D(2025, 1, 1), "4"), (2, "R", D(2025, 1, 1), "005"),
                                   (3, "R", D(2025, 1, 1), "9"), (4, "R", D(2025, 1, 2), "4"),
                                   (5, "R", D(2025, 1, 1), "б/н")],
                                  "trip_id long, route string, trip_date date, duty string")
    got = {r.trip_id: (r.match, r.fleet_unit, r.site) for r in enrich.with_roster(trips, roster).collect()}
    assert got == {1: ("duty", "2", "South"), 2: ("duty", "3", None), 3: ("fallback", "1", "North"),
                   4: ("none", None, None), 5: ("fallback", "1", "North")}


def test_completion_ratios_of_sums(spark):
    def t(i, day, reason, route, planned="06:00"):
        return (i, route, D(2025, 1, day), reason, "НП", planned, "1", Decimal(1), 80, Decimal(1), "1", "N",
                D(2025, 1, 1))
    rows = [t(1, 1, None, "A"), t(2, 1, "x", "A")] + [t(10 + i, 1, None, "B") for i in range(8)] + \
           [t(30 + i, 2, "x", "A") for i in range(4)]
    base = completion.completion_base(_prep(spark, rows))
    pivot = {(r.route, r.is_total): r for r in completion.completion_pivot(base).collect()}
    assert (pivot[("A", False)].d01, pivot[("A", False)].d02, pivot[("A", False)].month_total) == (50.0, 0.0, 16.67)
    assert (pivot[("B", False)].d01, pivot[("B", False)].d02, pivot[("B", False)].month_total) == (100.0, None, 100.0)
    assert (pivot[(None, True)].d01, pivot[(None, True)].d02, pivot[(None, True)].month_total) == (90.0, 0.0, 64.29)
    a_day2 = base.where((F.col("route") == "A") & (F.dayofmonth("trip_date") == 2)).first()
    assert a_day2.fact is None and a_day2.pct is None


def test_percent_rounding_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(1, 32), (203, 200), (0, 0)], "fact long, plan long")
    got = [r.p for r in df.select(completion_percent(F.col("fact"), F.col("plan")).alias("p")).collect()]
    assert got == [3.12, 101.5, None]


def test_damage_imputation_and_groups(spark):
    facts = spark.createDataFrame([
        (None, Decimal(0), Decimal(400), True), (None, Decimal(0), Decimal(400), False),
        (None, None, Decimal(400), False), (None, Decimal(50), Decimal(400), False),
        ("Ремзона", Decimal(0), Decimal(400), False), (None, Decimal(0), None, False)],
        "department string, damage decimal(18,4), trip_price decimal(18,2), penalty_free boolean")
    got = [r.d for r in facts.select(incidents.imputed_damage(
        F.col("damage"), F.col("department"), F.col("trip_price"), F.col("penalty_free")).alias("d")).collect()]
    assert got == [Decimal("400.0000"), Decimal("1404.0000"), None, Decimal("50.0000"), Decimal("0.0000"), None]
    cases = spark.createDataFrame([
        ("Эксплуатация", None), ("Эксплуатация", "Запланированный срыв"),
        ("Эксплуатация", "Запланированный срыв; Отсутствие водителя"), ("ОЭ", "Отсутствие водителя"),
        ("Колонна № 12", None), ("Колонна №12", None), ("ЦДС", "x"), (None, "x"), ("ремзона", None)],
        "department string, reason string")
    got = [r.g for r in cases.select(incidents.responsibility_group(F.col("department"), F.col("reason"))
                                     .alias("g")).collect()]
    assert got == ["no_driver", "operations", "unknown", "unknown", "operations", "unknown", "other", "unknown",
                   "unknown"]


def test_matrix_share_rules_and_empty_days(spark):
    cal = spark.createDataFrame([(D(2025, 2, d),) for d in range(1, 5)], "event_date date")
    long_form = spark.createDataFrame([
        ("forecast", D(2025, 2, 1), "repair", Decimal(702), 2), ("forecast", D(2025, 2, 2), "repair", Decimal(702), 1),
        ("forecast", D(2025, 2, 3), "repair", Decimal(702), 1), ("forecast", D(2025, 2, 4), "unknown", Decimal(5), 1)],
        "register string, event_date date, grp string, damage_sum decimal(30,4), incidents long")
    daily = spark.createDataFrame([(D(2025, 2, 1), 1404.0), (D(2025, 2, 3), 0.0)], "trip_date date, max_damage double")
    got = {r.event_date.day: r for r in damage.damage_matrix(cal, long_form, daily).collect()}
    assert got[1].repair_fs == 0.5 and got[1].repair_fc == 2
    assert got[2].repair_fs == 0.0
    assert got[3].repair_fs is None and got[3].repair_fd == 702.0
    assert all(got[4][c] is None for c in damage.MATRIX_COLUMNS)


def test_service_dates_and_unit_labels(spark):
    df = spark.createDataFrame([("05.01.2025", "Колонна № 7"), ("5.1.2025", "Колонна № 12"),
                                ("2025-01-05", "7"), ("31.02.2025", None), ("", "Колонна № 7 ")], "t string, u string")
    got = [(r.d, r.f) for r in df.select(parse_service_date("t").alias("d"), unit_from_label("u").alias("f")).collect()]
    assert got == [(D(2025, 1, 5), "7"), (D(2025, 1, 5), "12"), (None, "7"), (None, None), (None, "7")]


def test_calendar_labels_and_sites(spark):
    from routeledger.functions.dates import day_label, month_name, previous_day
    from routeledger.operators.enrich import for_sites
    r = spark.createDataFrame([(D(2025, 3, 1),)], "d date").select(
        day_label("d").alias("l"), previous_day("d").alias("p"), month_name("d").alias("m")).first()
    assert (r.l, r.p, r.m) == ("01.03", D(2025, 2, 28), "Март")
    trips = spark.createDataFrame([(1, "x"), (2, "y")], "trip_id long, site string")
    assert for_sites(trips, ["x"]).count() == 1


def test_next_day_empty_flag(spark):
    cal = spark.createDataFrame([(D(2025, 2, d),) for d in range(1, 4)], "event_date date")
    long_form = spark.createDataFrame([("forecast", D(2025, 2, 1), "repair", Decimal(1), 1)],
                                      "register string, event_date date, grp string, damage_sum decimal(30,4), "
                                      "incidents long")
    daily = spark.createDataFrame([(D(2025, 2, 1), 10.0)], "trip_date date, max_damage double")
    m = damage.damage_matrix(cal, long_form, daily).withColumn("scope", F.lit("all"))
    got = {r.event_date.day: r.next_day_empty for r in damage.with_next_day_empty(m).collect()}
    assert got == {1: True, 2: True, 3: False}
