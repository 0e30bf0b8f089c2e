"""Star-schema warehouse: dimensions, fact load, constraint checks, reports.

Tables (see :mod:`wxlake.schemas`): ``dim_time`` (one row per UTC hour,
``time_id`` = yyyyMMddHH), ``dim_location`` (one row per coordinate pair,
serial ``location_id``) and ``fact_measurement`` (one reading, with
``measure_id`` = location_id * 2^32 + epoch seconds so that a reload of the
same reading gets the same key).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions import calendar as cal
from wxlake.functions.fixed_point import is_invalid, is_overflow, to_coordinate, to_fixed
from wxlake.operators.keys import assign_keys
from wxlake.schemas import DIM_LOCATION, FACT_COLUMNS, FACT_MEASURES, LAKE_COLUMNS

PAIR = ["latitude", "longitude"]
LOCATION_ATTRS = ["city", "region", "country", "zone_type"]
LOCATION_COLUMNS = [f.name for f in DIM_LOCATION.fields]

# Text limits of the location dimension, in code points.
CITY_MAX, COUNTRY_MAX, REGION_MAX, ZONE_MAX = 100, 100, 100, 20


def _and(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _reasons(pairs: list[tuple[str, Column]]) -> Column:
    """Sorted array of the codes whose condition holds."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in pairs]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))


# ---------------------------------------------------------------- time


def time_dimension(
    hours: DataFrame, hour_col: str = "hour_start", seasons: list[str] | None = None
) -> DataFrame:
    """Calendar parts and French labels for each distinct UTC hour.

    ``seasons`` maps months 1-12 to season labels (default: meteorological
    seasons, Hiver from December to February).
    """
    h = F.col(hour_col)
    return (
        hours.select(F.date_trunc("hour", h).alias("hour_start"))
        .distinct()
        .select(
            cal.time_id(F.col("hour_start")).alias("time_id"),
            F.to_date("hour_start").alias("date"),
            F.year("hour_start").alias("year"),
            F.month("hour_start").alias("month"),
            F.dayofmonth("hour_start").alias("day"),
            F.hour("hour_start").alias("hour"),
            cal.weekday(F.to_date("hour_start")).alias("weekday"),
            cal.day_name(F.to_date("hour_start")).alias("day_name"),
            cal.month_name(F.month("hour_start")).alias("month_name"),
            cal.season(F.month("hour_start"), seasons).alias("season"),
            "hour_start",
        )
    )


def build_time_dimension(lake: DataFrame, seasons: list[str] | None = None) -> DataFrame:
    """One dim_time row per UTC hour that holds a lake reading."""
    timed = lake.filter(F.col("timestamp").isNotNull()).select(
        F.date_trunc("hour", "timestamp").alias("hour_start")
    )
    return time_dimension(timed, seasons=seasons)


# ------------------------------------------------------------ location


def _valid_pair(df: DataFrame) -> Column:
    return (
        df["latitude"].isNotNull()
        & df["longitude"].isNotNull()
        & df["latitude"].between(-90, 90)
        & df["longitude"].between(-180, 180)
    )


def chosen_locations(registry: DataFrame) -> DataFrame:
    """Per registry coordinate pair, the attributes of its smallest site code,
    with ``passes`` telling whether they fit the dimension's constraints."""
    cands = registry.filter(_valid_pair(registry))
    g = cands.groupBy(*PAIR).agg(
        F.min(F.struct("site_code", *LOCATION_ATTRS)).alias("c")
    )
    chosen = g.select(*PAIR, *[F.col(f"c.{a}").alias(a) for a in ["site_code", *LOCATION_ATTRS]])
    passes = (
        F.col("city").isNotNull()
        & (F.char_length("city") <= CITY_MAX)
        & F.col("country").isNotNull()
        & (F.char_length("country") <= COUNTRY_MAX)
        & F.coalesce(F.char_length("region") <= REGION_MAX, F.lit(True))
        & F.coalesce(F.char_length("zone_type") <= ZONE_MAX, F.lit(True))
    )
    return chosen.withColumn("passes", passes)


def registry_rejects(registry: DataFrame) -> DataFrame:
    """Registry rows that cannot enter dim_location, with every reason."""
    first = registry.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).groupBy(
        *[F.col(c).alias(f"_{c}") for c in PAIR]
    ).agg(F.min("site_code").alias("_first"))
    on = (registry["latitude"] == first["_latitude"]) & (registry["longitude"] == first["_longitude"])
    r = registry.join(first, on, "left")
    reasons = _reasons(
        [
            ("null_latitude", F.col("latitude").isNull()),
            ("null_longitude", F.col("longitude").isNull()),
            ("latitude_range", ~F.col("latitude").between(-90, 90)),
            ("longitude_range", ~F.col("longitude").between(-180, 180)),
            ("null_city", F.col("city").isNull()),
            ("city_length", F.char_length("city") > CITY_MAX),
            ("null_country", F.col("country").isNull()),
            ("country_length", F.char_length("country") > COUNTRY_MAX),
            ("region_length", F.char_length("region") > REGION_MAX),
            ("zone_length", F.char_length("zone_type") > ZONE_MAX),
            ("shared_pair", F.col("site_code") > F.col("_first")),
        ]
    )
    return r.select("site_code", reasons.alias("reasons")).filter(F.size("reasons") > 0)


def _new_pairs(chosen: DataFrame, existing: DataFrame) -> DataFrame:
    new = assign_keys(chosen.filter("passes"), existing, PAIR, "location_id")
    return new.select(F.col("location_id").cast("int").alias("location_id"), *LOCATION_COLUMNS[1:])


def build_location_dimension(registry: DataFrame, existing: DataFrame) -> DataFrame:
    """dim_location extended with new registry pairs; existing rows unchanged.

    New pairs are numbered above the current greatest id, consecutively in
    ascending (latitude, longitude).
    """
    new = _new_pairs(chosen_locations(registry), existing)
    return existing.select(*LOCATION_COLUMNS, F.lit(False).alias("is_new")).unionByName(
        new.withColumn("is_new", F.lit(True))
    )


def upsert_location_dimension(registry: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge the registry into dim_location, every id kept, with the action taken."""
    chosen = chosen_locations(registry)
    ok = chosen.filter("passes").select(*PAIR, *[F.col(a).alias(f"_new_{a}") for a in LOCATION_ATTRS])
    merged = existing.join(ok, PAIR, "left")
    has_new = F.col("_new_city").isNotNull()
    differs = reduce(
        lambda a, b: a | b, [~F.col(a).eqNullSafe(F.col(f"_new_{a}")) for a in LOCATION_ATTRS]
    )
    kept = merged.select(
        "location_id",
        *[F.when(has_new, F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a) for a in ["city", "region", "country"]],
        *PAIR,
        F.when(has_new, F.col("_new_zone_type")).otherwise(F.col("zone_type")).alias("zone_type"),
        F.when(has_new & differs, F.lit("updated")).otherwise(F.lit("unchanged")).alias("action"),
    )
    new = _new_pairs(chosen, existing).withColumn("action", F.lit("inserted"))
    return kept.select(*LOCATION_COLUMNS, "action").unionByName(new)


# ---------------------------------------------------------------- facts


def compared_pair(default_pair: tuple | None) -> tuple[Column, Column]:
    """A lake row's coordinates as the location dimension stores them;
    ``default_pair`` stands in where both are null."""
    lat, lon = to_coordinate(F.col("latitude"), 10), to_coordinate(F.col("longitude"), 11)
    if default_pair is None:
        return lat, lon
    no_pair = F.col("latitude").isNull() & F.col("longitude").isNull()
    return (
        F.when(no_pair, F.lit(default_pair[0]).cast("decimal(10,8)")).otherwise(lat),
        F.when(no_pair, F.lit(default_pair[1]).cast("decimal(11,8)")).otherwise(lon),
    )


def checked_measures(wind_factor: float = 1.0) -> tuple[list[Column], list[tuple[str, Column]]]:
    """The fixed-point measures (``fx_<col>``) of a reading, and the codes of
    values that are no number or too large, with their conditions."""
    fixed, checks = [], []
    for wire, col, p, s in FACT_MEASURES:
        v = F.col(wire)
        if wire == "windSpeed" and wind_factor != 1.0:
            v = (v * F.lit(float(wind_factor))).cast("float")
        checks.append((f"{col}_invalid", is_invalid(v)))
        checks.append((f"{col}_overflow", is_overflow(v, p, s)))
        fixed.append(to_fixed(v, p, s).alias(f"fx_{col}"))
    return fixed, checks


def resolve_lake(
    lake: DataFrame, dim_location: DataFrame, default_pair: tuple | None, wind_factor: float = 1.0
) -> DataFrame:
    """Lake rows with their location_id, fixed-point measures (``fx_<col>``)
    and ``reasons``: every constraint the row breaks, sorted.

    Wind is stored in km/h; ``wind_factor`` converts a source that reports
    another unit (1.0 passes the value through).
    """
    lat, lon = compared_pair(default_pair)
    staged = lake.select(*LAKE_COLUMNS, lat.alias("_lat"), lon.alias("_lon"))
    dims = dim_location.select(
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "location_id"
    )
    resolved = staged.join(dims, ["_lat", "_lon"], "left")
    fixed, checks = checked_measures(wind_factor)
    checks += [("null_time", F.col("timestamp").isNull()), ("unknown_location", F.col("location_id").isNull())]
    return resolved.select(*LAKE_COLUMNS, "location_id", *fixed, _reasons(checks).alias("reasons"))


def resolve_sites(readings: DataFrame, registry: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Readings of named sites, resolved like lake rows: the place is that of
    the site's registered coordinates.  ``source_file`` is null.

    Of a site registered more than once, the smallest complete pair counts.
    """
    complete = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    sites = registry.groupBy(F.col("site_code").alias("_site")).agg(F.min(F.when(complete, F.struct(*PAIR))).alias("_pair"))
    dims = dim_location.select(F.struct(*PAIR).alias("_pair"), "location_id")
    found = readings.join(sites.join(dims, "_pair", "left"), readings["site"] == F.col("_site"), "left")
    fixed, checks = checked_measures()
    checks += [("unknown_site", F.col("_site").isNull()), ("unknown_location", F.col("_site").isNotNull() & F.col("location_id").isNull())]
    no_file = F.lit(None).cast("string").alias("source_file")
    return found.select(*readings.columns, no_file, "location_id", *fixed, _reasons(checks).alias("reasons"))


def match_rounded(rejected: DataFrame, dim_location: DataFrame, default_pair: tuple | None, decimals: int = 4) -> DataFrame:
    """Refused lake rows with the ``location_id`` that their rounded coordinates mean.

    It is null where another reason stands in the way too, and where no
    location, or more than one, has the same pair once rounded half up.
    """
    lat, lon = compared_pair(default_pair)
    places = dim_location.groupBy(*[F.round(c, decimals).alias(f"_{c}") for c in PAIR]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("location_id").alias("location_id")
    )
    only = F.col("reasons") == F.array(F.lit("unknown_location"))
    staged = rejected.select(
        "*", F.when(only, F.round(lat, decimals)).alias("_latitude"), F.when(only, F.round(lon, decimals)).alias("_longitude")
    )
    found = staged.join(places.where("_n = 1"), ["_latitude", "_longitude"], "left")
    return found.select(*rejected.columns, "location_id")


def conform_measures(readings: DataFrame) -> DataFrame:
    """Snake-case fixed-point measures of lake readings (null when a value
    is NaN, infinite or does not fit its decimal)."""
    return readings.select(
        *[c for c in readings.columns if c not in [w for w, _, _, _ in FACT_MEASURES]],
        *[to_fixed(F.col(w), p, s).alias(c) for w, c, p, s in FACT_MEASURES],
    )


def add_lineage(
    df: DataFrame, loaded_at: Column | None = None, api_source: str = "weather_api"
) -> DataFrame:
    """Load time (default: now), source file (kept, or the file the row was
    read from) and API name of each row."""
    source = F.col("source_file") if "source_file" in df.columns else F.col("_metadata.file_name")
    api = F.lit(api_source)
    if "api_source" in df.columns:
        api = F.coalesce(F.col("api_source"), api)
    when = loaded_at if loaded_at is not None else F.current_timestamp()
    return df.withColumn("source_file", source).withColumn("loaded_at", when).withColumn("api_source", api)


def check_columns(df: DataFrame, spec: dict[str, dict]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (valid, rejected with ``reasons``) by a column spec.

    ``spec`` maps a column to constraints: ``required`` (not null),
    ``max_length`` (code points) and ``decimal`` ((precision, scale) the
    value must fit once rounded).  Reason codes are ``<col>_null``,
    ``<col>_length``, ``<col>_invalid`` (NaN or infinite) and
    ``<col>_overflow``.
    """
    checks = []
    for col, rules in spec.items():
        c = F.col(col)
        if rules.get("required"):
            checks.append((f"{col}_null", c.isNull()))
        if "max_length" in rules:
            checks.append((f"{col}_length", F.char_length(c) > rules["max_length"]))
        if "decimal" in rules:
            p, s = rules["decimal"]
            checks.append((f"{col}_invalid", is_invalid(c)))
            checks.append((f"{col}_overflow", is_overflow(c, p, s)))
    tagged = df.withColumn("reasons", _reasons(checks))
    return tagged.filter(F.size("reasons") == 0).drop("reasons"), tagged.filter(F.size("reasons") > 0)


def warehouse_rejects(resolved: DataFrame) -> DataFrame:
    """Lake rows the load refuses, with the sorted codes they break."""
    return resolved.filter(F.size("reasons") > 0).select(*LAKE_COLUMNS, "reasons")


def load_facts(
    resolved: DataFrame,
    loaded_at: Column | None = None,
    api_source: str = "weather_api",
    first_by: tuple[str, ...] = ("source_file",),
) -> DataFrame:
    """New fact rows: one per (location_id, second) of the accepted rows.

    Among rows of one location and second, the smallest in ``first_by`` wins,
    then the smallest measures with nulls first.
    """
    ok = resolved.filter(F.size("reasons") == 0)
    seconds = F.unix_seconds("timestamp")
    measure_id = F.col("location_id").cast("long") * F.lit(2**32) + seconds
    cols = [c for _, c, _, _ in FACT_MEASURES]
    g = ok.groupBy(
        measure_id.alias("measure_id"),
        cal.time_id(F.col("timestamp")).alias("time_id"),
        F.col("location_id"),
    ).agg(
        F.min(F.struct(F.struct(*first_by).alias("_first"), *[F.col(f"fx_{c}").alias(c) for c in cols], "source_file")).alias("w")
    )
    return g.select(
        "measure_id",
        "time_id",
        F.col("location_id").cast("int").alias("location_id"),
        *[F.col(f"w.{c}").alias(c) for c in cols],
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"),
        F.col("w.source_file").alias("source_file"),
        F.lit(api_source).alias("api_source"),
    ).select(*FACT_COLUMNS)


def winning_facts(new: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows of ``new`` that ``fact`` lacks, or holds from a later source file
    (a null file comes first)."""
    held = (
        fact.join(new.select("measure_id"), "measure_id", "left_semi")
        .groupBy("measure_id")
        .agg(F.min(F.struct("source_file")).alias("_held"))
    )
    wins = F.col("_held").isNull() | (F.struct("source_file") < F.col("_held"))
    return new.join(held, "measure_id", "left").where(wins).select(*FACT_COLUMNS)


def unloaded_lake(lake: DataFrame, fact: DataFrame) -> DataFrame:
    """Lake rows of files that no fact names yet."""
    loaded = fact.select("source_file").filter(F.col("source_file").isNotNull()).distinct()
    return lake.join(loaded, "source_file", "left_anti").select(*LAKE_COLUMNS)


def default_coordinates(registry: DataFrame, site: str | None) -> tuple | None:
    """Registry coordinates of ``site`` (the site of keyless readings)."""
    if site is None:
        return None
    row = registry.filter(F.col("site_code") == site).select(*PAIR).first()
    if row is None or row["latitude"] is None or row["longitude"] is None:
        return None
    return (str(row["latitude"]), str(row["longitude"]))


# --------------------------------------------------------------- checks


def check_unique(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Key values occurring more than once, per named check.

    ``tables`` maps a check name to (table, key columns).  Rows with a null
    key column are not checked; values are shown as text joined by ``|``.
    """
    parts = []
    for name, (df, keys) in tables.items():
        nonnull = df.filter(_and([F.col(k).isNotNull() for k in keys]))
        g = nonnull.groupBy(F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        parts.append(g.filter(F.col("rows") > 1).select(F.lit(name).alias("check_name"), "key_value", "rows"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def with_problems(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Facts with ``problems``: a missing location, a time_id that is no real hour, or none."""
    ids = dim_location.select(F.col("location_id").alias("_loc")).distinct()
    problems = _reasons(
        [
            ("missing_location", F.col("_loc").isNull()),
            ("invalid_time", cal.time_id_hour(F.col("time_id")).isNull()),
        ]
    )
    return fact.join(ids, fact["location_id"] == ids["_loc"], "left").select(*fact.columns, problems.alias("problems"))


def check_references(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Facts whose location is missing or whose time_id is no real hour."""
    found = with_problems(fact, dim_location).filter(F.size("problems") > 0)
    return found.select("measure_id", "location_id", "time_id", "problems")


def first_loads(fact: DataFrame) -> DataFrame:
    """Facts without those that a later load of the same file brought again.

    A file counts as loaded at the earliest ``loaded_at`` of its facts; facts
    without a file name or load time are never repeats.
    """
    loads = fact.groupBy(F.col("source_file").alias("_file")).agg(F.min("loaded_at").alias("_first"))
    loads = loads.where("_file is not null and _first is not null")
    again = F.coalesce(F.col("loaded_at") > F.col("_first"), F.lit(False))
    return fact.join(loads, fact["source_file"] == loads["_file"], "left").where(~again).select(*fact.columns)


def tidy_facts(fact: DataFrame, dim_location: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts of first loads that resolve to an hour and a location, with their ``date``;
    and all unresolved facts with their ``problems``.

    Tidying the first result again changes nothing.
    """
    facts = fact.drop("date", "problems")
    tagged = with_problems(facts, dim_location)
    kept = first_loads(tagged).where(F.size("problems") == 0)
    kept = kept.select(cal.time_id_date(F.col("time_id")).alias("date"), *facts.columns)
    return kept, tagged.where(F.size("problems") > 0)


# -------------------------------------------------------------- reports


def located_facts(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Facts joined to their location; facts without one are left out."""
    loc = dim_location.select("location_id", "city", "region", "country", *PAIR, "zone_type")
    return fact.join(loc, "location_id", "inner")


def _date() -> Column:
    """Calendar date of the fact's time_id."""
    return cal.time_id_date(F.col("time_id"))


def _avg(c: str) -> Column:
    return F.avg(F.col(c).cast("double"))


def hottest_per_country(fact: DataFrame, dim_location: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest temperature facts of each country.

    ``row_number() <= k`` lets Spark cut each country to its top ``k`` in
    every task before the shuffle, so a large country never reaches one
    task whole.
    """
    f = located_facts(fact.filter(F.col("temperature").isNotNull()), dim_location)
    w = Window.partitionBy("country").orderBy(F.desc("temperature"), F.asc("measure_id"))
    ranked = f.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "country", F.col("rank").cast("int").alias("rank"), "measure_id", "location_id",
        "time_id", "temperature",
    )


def daily_location_summary(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    f = located_facts(fact, dim_location)
    return f.groupBy("location_id", _date().alias("date")).agg(
        F.first("city").alias("city"),
        F.first("country").alias("country"),
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("temperature_min"),
        F.max("temperature").alias("temperature_max"),
        _avg("temperature").alias("temperature_avg"),
        _avg("humidity").alias("humidity_avg"),
        F.sum("rain_intensity").alias("rain_total"),
    )


def monthly_location_climate(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per location and month, from daily partial aggregates.

    Daily highs and lows, temperature sums and wet-hour counts are
    aggregated per (location, day) first; the month then combines days.
    """
    f = located_facts(fact, dim_location)
    t = F.col("temperature").cast("double")
    daily = f.groupBy("location_id", _date().alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(t).alias("n_t"),
        F.sum(t).alias("sum_t"),
        F.max(t).alias("hi"),
        F.min(t).alias("lo"),
        F.countDistinct(F.when(F.col("rain_intensity") > 0, F.col("time_id"))).alias("wet"),
        F.sum("rain_intensity").alias("rain"),
    )
    return daily.groupBy("location_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("n").cast("long").alias("readings"),
        F.count(F.when(F.col("n_t") > 0, 1)).alias("days"),
        F.avg("hi").alias("mean_daily_max"),
        F.avg("lo").alias("mean_daily_min"),
        F.when(F.sum("n_t") > 0, F.sum("sum_t") / F.sum("n_t")).alias("temperature_avg"),
        F.sum("wet").cast("long").alias("wet_hours"),
        F.sum("rain").cast("decimal(18,3)").alias("rain_total"),
    )


def seasonal_zone_summary(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    f = located_facts(fact, dim_location)
    return f.groupBy(cal.season(cal.time_id_month(F.col("time_id"))).alias("season"), "zone_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("location_id").alias("locations"),
        _avg("temperature").alias("temperature_avg"),
        _avg("humidity").alias("humidity_avg"),
        _avg("rain_intensity").alias("rain_avg"),
    )


def star_query(
    fact: DataFrame,
    dim_location: DataFrame,
    dates: tuple[str, str] | None = None,
    box: tuple[float, float, float, float] | None = None,
    by: tuple[str, ...] = ("country", "date"),
) -> DataFrame:
    """Facts filtered by date range and coordinate box, aggregated ``by``.

    The date range becomes a ``time_id`` range, which Parquet pushes down
    to skip row groups; ``box`` is (lat_min, lat_max, lon_min, lon_max).
    """
    if dates is not None:
        lo = int(dates[0].replace("-", "")) * 100
        hi = int(dates[1].replace("-", "")) * 100 + 23
        fact = fact.filter(F.col("time_id").between(lo, hi))
    loc = dim_location
    if box is not None:
        loc = loc.filter(
            F.col("latitude").between(box[0], box[1]) & F.col("longitude").between(box[2], box[3])
        )
    f = located_facts(fact, loc).withColumn("date", _date())
    if dates is not None:
        f = f.filter(F.col("date").between(F.lit(dates[0]).cast("date"), F.lit(dates[1]).cast("date")))
    return f.groupBy(*by).agg(
        F.count(F.lit(1)).alias("readings"),
        _avg("temperature").alias("temperature_avg"),
        F.min("temperature").alias("temperature_min"),
        F.max("temperature").alias("temperature_max"),
        _avg("humidity").alias("humidity_avg"),
        F.sum("rain_intensity").alias("rain_total"),
    )


def monthly_rollup(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Readings rolled up city -> region -> country -> all, per month."""
    f = located_facts(fact, dim_location).withColumn(
        "month", F.trunc(_date(), "month")
    )
    sets = [
        ["country", "region", "city", "month"],
        ["country", "region", "month"],
        ["country", "month"],
        ["month"],
        [],
    ]
    g = f.groupingSets(sets, "country", "region", "city", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        _avg("temperature").alias("temperature_avg"),
        F.sum("rain_intensity").alias("rain_total"),
        F.grouping_id("country", "region", "city", "month").alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 4)
        .when(F.col("_gid") == 2, 3)
        .when(F.col("_gid") == 6, 2)
        .when(F.col("_gid") == 14, 1)
        .otherwise(0)
    )
    return g.select(
        level.cast("int").alias("level"), "country", "region", "city", "month",
        "readings", "temperature_avg", "rain_total",
    )


def load_audit(fact: DataFrame, since: str | None = None, source_file: str | None = None) -> DataFrame:
    """Per source file: facts, loads, load times, sources, reload flag."""
    if since is not None:
        fact = fact.filter(F.col("loaded_at") >= F.lit(since).cast("timestamp"))
    if source_file is not None:
        fact = fact.filter(F.col("source_file") == source_file)
    g = fact.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("facts"),
        F.countDistinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.sum(F.when(F.col("loaded_at").isNull(), 1).otherwise(0)).cast("long").alias("null_loaded_at"),
        F.array_sort(F.collect_set("api_source")).alias("api_sources"),
    )
    return g.withColumn("reloaded", F.col("loads") > 1)


def lake_fact_reconciliation(lake: DataFrame, fact: DataFrame) -> DataFrame:
    """Per file name in the lake or the fact: rows on each side and a status."""
    l = lake.filter(F.col("source_file").isNotNull()).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lake_rows")
    )
    f = fact.filter(F.col("source_file").isNotNull()).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    j = l.join(f, "source_file", "full_outer").select(
        "source_file",
        F.coalesce("lake_rows", F.lit(0)).cast("long").alias("lake_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
    )
    status = (
        F.when(F.col("fact_rows") == 0, "not_loaded")
        .when(F.col("lake_rows") == 0, "gone_from_lake")
        .otherwise("loaded")
    )
    return j.withColumn("status", status)
