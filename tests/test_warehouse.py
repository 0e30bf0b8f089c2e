"""Warehouse dimensions, load rules and checks on hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wxlake.operators import warehouse as wh
from wxlake.schemas import DIM_LOCATION, LAKE

REGISTRY = "site_code string, city string, region string, country string, latitude decimal(10,8), longitude decimal(11,8), zone_type string"


@pytest.fixture(scope="module")
def registry(spark):
    # Registry rows made up for the test, each breaking one constraint.
    d = Decimal
    rows = [
        ("ST-1", "Alpha", "R1", "C1", d("10.00000000"), d("20.00000000"), "urbain"),
        ("ST-2", "ALPHA", "R1", "C1", d("10.00000000"), d("20.00000000"), "rural"),  # shares ST-1's pair
        ("ST-3", "Beta", None, "C1", d("11.50000000"), d("21.25000000"), None),
        ("ST-4", "G" * 101, "R2", "C2", d("12.00000000"), d("22.00000000"), "côtier"),  # city too long
        ("ST-5", None, "R2", "C2", d("13.00000000"), d("23.00000000"), "rural"),
        ("ST-6", "Delta", "R2", "C2", None, d("24.00000000"), "rural"),
        ("ST-7", "Eps", "R3", "C3", d("14.00000000"), d("190.00000000"), "rural"),
        ("ST-8", "Zeta", "R3", "C3", d("9.00000000"), d("19.00000000"), "  Urbain\t"),
    ]
    return spark.createDataFrame(rows, REGISTRY)


@pytest.fixture(scope="module")
def existing(spark):
    rows = [(7, "Beta", None, "C1", Decimal("11.50000000"), Decimal("21.25000000"), "rural")]
    return spark.createDataFrame(rows, DIM_LOCATION)


def test_registry_rejects(registry):
    got = {r.site_code: r.reasons for r in wh.registry_rejects(registry).collect()}
    assert got == {
        "ST-2": ["shared_pair"],
        "ST-4": ["city_length"],
        "ST-5": ["null_city"],
        "ST-6": ["null_latitude"],
        "ST-7": ["longitude_range"],
    }


def test_location_dimension_keeps_ids_and_numbers_new_pairs(registry, existing):
    got = wh.build_location_dimension(registry, existing).collect()
    by_id = {r.location_id: r for r in got}
    assert by_id[7].is_new is False and by_id[7].zone_type == "rural"
    new = sorted((r.latitude, r.location_id, r.city) for r in got if r.is_new)
    assert new == [(Decimal("9.00000000"), 8, "Zeta"), (Decimal("10.00000000"), 9, "Alpha")]


def test_upsert_actions(registry, existing):
    got = {r.location_id: r for r in wh.upsert_location_dimension(registry, existing).collect()}
    assert got[7].action == "updated" and got[7].zone_type is None
    assert {r.action for i, r in got.items() if i != 7} == {"inserted"}
    again = wh.upsert_location_dimension(registry, wh.upsert_location_dimension(registry, existing).drop("action"))
    assert {r.action for r in again.collect()} == {"unchanged"}


def test_load_rules(spark, registry, existing):
    t = dt.datetime(2024, 2, 29, 23, 59, 59)
    rows = [
        (20.0, 50.0, 1.0, 10.0, 0.0, t, 10.0, 20.0, "b.parquet"),
        (19.0, 50.0, 1.0, 10.0, 0.0, t, 10.0, 20.0, "a.parquet"),  # same second, smaller file wins
        (999.99, 150.0, None, None, None, t, 11.5, 21.25, "a.parquet"),
        (999.995, 50.0, 1.0, 1.0, 0.0, t, 11.5, 21.25, "a.parquet"),
        (float("nan"), 50.0, 1.0, 1.0, 0.0, t, 11.5, 21.25, "a.parquet"),
        (1.0, 50.0, 1.0, 1.0, 0.0, None, 11.5, 21.25, "a.parquet"),
        (1.0, 50.0, 1.0, 1.0, 0.0, t, 50.0, 50.0, "a.parquet"),
        (1.0, 50.0, 1.0, 1.0, 0.0, t + dt.timedelta(hours=1), None, None, "a.parquet"),
    ]
    lake = spark.createDataFrame(rows, LAKE)
    dims = wh.build_location_dimension(registry, existing)
    resolved = wh.resolve_lake(lake, dims, ("11.50000000", "21.25000000"))
    rejects = sorted(tuple(r.reasons) for r in wh.warehouse_rejects(resolved).collect())
    assert rejects == [("null_time",), ("temperature_invalid",), ("temperature_overflow",), ("unknown_location",)]
    facts = {r.measure_id: r for r in wh.load_facts(resolved, F.lit(t)).collect()}
    alpha = [r for r in facts.values() if r.location_id == 9]
    assert len(alpha) == 1 and alpha[0].source_file == "a.parquet" and alpha[0].temperature == Decimal("19.00")
    assert alpha[0].time_id == 2024022923
    assert alpha[0].measure_id == 9 * 2**32 + int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    beta = sorted((r.time_id, r.temperature, r.humidity) for r in facts.values() if r.location_id == 7)
    assert beta == [(2024022923, Decimal("999.99"), Decimal("150.00")), (2024030100, Decimal("1.00"), Decimal("50.00"))]


def test_reference_checks(spark):
    facts = spark.createDataFrame(
        [(1, 2024022912, 7), (2, 2024023012, 7), (3, 2024010124, 99), (4, 2025123123, 7)],
        "measure_id long, time_id int, location_id int",
    )
    locs = spark.createDataFrame([(7,)], "location_id int")
    got = {r.measure_id: r.problems for r in wh.check_references(facts, locs).collect()}
    assert got == {2: ["invalid_time"], 3: ["invalid_time", "missing_location"]}


def test_time_dimension_labels(spark):
    hours = [dt.datetime(2024, 2, 29, 5), dt.datetime(2024, 12, 31, 23), dt.datetime(2025, 3, 1, 0), dt.datetime(2025, 6, 2, 0)]
    df = spark.createDataFrame([(h,) for h in hours], "hour_start timestamp")
    got = {r.time_id: r for r in wh.time_dimension(df).collect()}
    assert (got[2024022905].weekday, got[2024022905].day_name, got[2024022905].season) == (4, "Jeudi", "Hiver")
    assert (got[2024123123].month_name, got[2024123123].weekday) == ("Décembre", 2)
    assert (got[2025030100].season, got[2025030100].day_name) == ("Printemps", "Samedi")
    assert (got[2025060200].season, got[2025060200].weekday, got[2025060200].month_name) == ("Été", 1, "Juin")


def test_upsert_swaps_table_and_settles(spark, sf001, tmp_path):
    import uuid

    from wxlake.plans import warehouse_jobs
    from wxlake.sources import warehouse as catalog

    schema = f"wx_up_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{tmp_path}/{schema}'")
    catalog.adopt_table(spark, schema, "dim_location", spark.read.parquet(f"{sf001}/dw_location.parquet"))
    before = spark.table(f"{schema}.dim_location").count()
    first = warehouse_jobs.upsert_location_dimension(spark, sf001, schema=schema)
    actions = {r.action for r in first.collect()}
    assert "inserted" in actions and first.count() == spark.table(f"{schema}.dim_location").count() > before
    second = warehouse_jobs.upsert_location_dimension(spark, sf001, schema=schema)
    assert {r.action for r in second.collect()} == {"unchanged"}
    ids = [r.location_id for r in spark.table(f"{schema}.dim_location").collect()]
    assert len(ids) == len(set(ids))


def test_wind_factor_converts_before_fixed_point(spark, registry, existing):
    t = dt.datetime(2024, 3, 1, 12, 0)
    lake = spark.createDataFrame([(10.0, 50.0, 5.0, 1.0, 0.0, t, 11.5, 21.25, "a.parquet")], LAKE)
    dims = wh.build_location_dimension(registry, existing)
    kmh = wh.load_facts(wh.resolve_lake(lake, dims, None, wind_factor=3.6)).first()
    same = wh.load_facts(wh.resolve_lake(lake, dims, None)).first()
    assert kmh.wind_speed == Decimal("18.00") and same.wind_speed == Decimal("5.00")
