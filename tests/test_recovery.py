"""Facts from refused lake rows and from the topic, against row-by-row versions."""

import datetime as dt
import math
import uuid
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from wxlake.operators import warehouse as ops
from wxlake.plans import topic_jobs, warehouse_jobs
from wxlake.schemas import FACT_MEASURES, LAKE

EPOCH = dt.datetime(1970, 1, 1)


def _fixed(value, precision, scale):
    """The decimal of a float, None for null, or "bad"."""
    if value is None:
        return None
    if not math.isfinite(value):
        return "bad"
    found = Decimal(str(np.float32(value))).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    return found if abs(found) < 10 ** (precision - scale) else "bad"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rebuilt_facts_equal_a_row_by_row_version(spark, request, which):
    folder = request.getfixturevalue(which)
    registry = spark.read.parquet(f"{folder}/poll_locations.parquet")
    dims = warehouse_jobs.build_location_dimension(spark, folder)
    ids = {(r.latitude, r.longitude): r.location_id for r in dims.collect()}
    places = defaultdict(list)
    for r in registry.collect():
        places[r.site_code].append((r.latitude, r.longitude))
    want, refused = {}, 0
    rows = topic_jobs.site_readings(spark, folder).collect()
    for r in sorted(rows, key=lambda r: (r.site.encode(), r.timestamp)):
        pairs = [p for p in places.get(r.site, []) if None not in p]
        place = ids.get(min(pairs)) if pairs else None
        values = [_fixed(r[wire], p, s) for wire, _, p, s in FACT_MEASURES]
        if place is None or "bad" in values:
            refused += 1
            continue
        second = (r.timestamp - EPOCH) // dt.timedelta(seconds=1)
        want.setdefault(place * 2**32 + second, (int(r.timestamp.strftime("%Y%m%d%H")), place, *values))
    schema = f"rebuilt_{uuid.uuid4().hex[:8]}"
    facts = warehouse_jobs.rebuild_warehouse_from_topic(spark, folder, schema=schema).collect()
    assert len(facts) == len(want) > 0
    assert {r.measure_id: tuple(r)[1:8] for r in facts} == want
    assert {(r.source_file, r.api_source) for r in facts} == {(None, "weather_api")}
    assert spark.table(f"{schema}.reading_rejects").count() == refused
    assert spark.table(f"{schema}.fact_measurement").count() == len(want)


def test_rounded_coordinates_find_their_only_location(spark):
    # Made-up places and readings.
    places = [(1, 10.00004, 20.0), (2, 30.00011, 40.0), (3, 30.00009, 40.0), (4, -5.00005, 7.0)]
    dims = spark.createDataFrame(places, "location_id int, latitude double, longitude double").selectExpr(
        "location_id", "cast(latitude as decimal(10,8)) latitude", "cast(longitude as decimal(11,8)) longitude"
    )
    only, both = ["unknown_location"], ["null_time", "unknown_location"]
    pairs = [(10.0, 20.0, only), (10.0, 20.0, both), (30.0001, 40.0, only), (-5.0001, 7.0, only), (float("nan"), 20.0, only),
             (None, None, only), (None, 20.0, only), (float("inf"), 20.0, only)]
    rejected = spark.createDataFrame(pairs, "latitude double, longitude double, reasons array<string>")
    found = Counter((str(r.latitude), len(r.reasons), r.location_id) for r in ops.match_rounded(rejected, dims, ("10", "20")).collect())
    assert found == Counter([("10.0", 1, 1), ("10.0", 2, None), ("30.0001", 1, None), ("-5.0001", 1, 4), ("nan", 1, None),
                             ("None", 1, 1), ("None", 1, None), ("inf", 1, None)])


def test_recovered_readings_are_added_once(spark, sf001):
    schema = f"recovered_{uuid.uuid4().hex[:8]}"
    site = topic_jobs.resolve_default_site(topic_jobs.records(spark, sf001), None)
    registry = spark.read.parquet(f"{sf001}/poll_locations.parquet")
    new = warehouse_jobs.recover_rejected_readings(spark, sf001, site, schema)
    fact = spark.table(f"{schema}.fact_measurement")
    places = warehouse_jobs.build_location_dimension(spark, sf001).collect()
    tenth = Decimal("0.0001")
    by_pair = defaultdict(list)
    for r in places:
        by_pair[r.latitude.quantize(tenth, ROUND_HALF_UP), r.longitude.quantize(tenth, ROUND_HALF_UP)].append(r.location_id)
    want, left = set(), 0
    for r in warehouse_jobs.warehouse_rejects(spark, sf001, site).select(*[f.name for f in LAKE.fields], "reasons").collect():
        found = []
        if r.reasons == ["unknown_location"] and None not in (r.latitude, r.longitude) and math.isfinite(r.latitude + r.longitude):
            found = by_pair[tuple(Decimal(str(v)).quantize(Decimal("1e-8"), ROUND_HALF_UP).quantize(tenth, ROUND_HALF_UP) for v in (r.latitude, r.longitude))]
        if len(found) == 1:
            want.add(found[0] * 2**32 + (r.timestamp - EPOCH) // dt.timedelta(seconds=1))
        else:
            left += 1
    loaded = {r.measure_id for r in warehouse_jobs.load_warehouse(spark, sf001, site).collect()}
    assert {r.measure_id for r in new.collect()} == want - loaded
    assert fact.count() == fact.select("measure_id").distinct().count() == len(want | loaded)
    assert spark.table(f"{schema}.load_rejects").count() == left
    assert warehouse_jobs.recover_into(spark, schema, registry, site).count() == 0
