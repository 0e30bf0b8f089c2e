"""Warehouse jobs: build and load the star schema, check it, report on it.

Inputs are the site registry (``poll_locations``), the lake
(``lake_readings``), the warehouse as it stands (``dw_location``,
``dw_measurement``) and, for the site of keyless readings, the topic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.config import fresh_dir, use_utc
from wxlake.operators import places
from wxlake.operators import warehouse as ops
from wxlake.plans.topic_jobs import records, resolve_default_site, site_readings
from wxlake.schemas import DIM_LOCATION, FACT_COLUMNS, LAKE_COLUMNS, MEASURES
from wxlake.sources import warehouse as wh
from wxlake.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def _default_site(spark: SparkSession, folder: str, default_site: str | None) -> str | None:
    if default_site is not None:
        return default_site
    return resolve_default_site(records(spark, folder), None)


def _private_schema(spark: SparkSession, label: str) -> tuple[str, str]:
    name = f"wx_{label}_{uuid.uuid4().hex[:8]}"
    return name, fresh_dir(spark, f"{label}-warehouse")


# ----------------------------------------------------------- dimensions


def build_time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One dim_time row per UTC hour holding a lake reading."""
    return ops.build_time_dimension(_t(spark, folder, "lake_readings"))


def build_location_dimension(
    spark: SparkSession, folder: str, rejects_path: str | None = None
) -> DataFrame:
    """dim_location extended with new registry pairs; registry rejects are
    written with their reasons to ``rejects_path``."""
    registry = _t(spark, folder, "poll_locations")
    existing = _t(spark, folder, "dw_location")
    ops.registry_rejects(registry).write.mode("append").parquet(
        rejects_path or fresh_dir(spark, "registry-rejects")
    )
    return ops.build_location_dimension(registry, existing)


def registry_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows that cannot enter the location dimension, with reasons."""
    return ops.registry_rejects(_t(spark, folder, "poll_locations"))


def replace_table(spark: SparkSession, schema: str, table: str, rows: DataFrame, base: str) -> None:
    """Point ``schema.table`` at a freshly written copy of ``rows``.

    The rows are written to a new folder first; only then does one catalog
    change switch the table to it, so readers see the old or the new table,
    never a half-written one.
    """
    path = f"{base}/{table}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    if wh.table_exists(spark, schema, table):
        spark.sql(f"ALTER TABLE `{schema}`.`{table}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{schema}.{table}")
    else:
        spark.sql(f"CREATE TABLE `{schema}`.`{table}` USING parquet LOCATION '{path}'")


def same_place_candidates(spark: SparkSession, folder: str, km: float = 1, edits: int = 2) -> DataFrame:
    """Registered sites and stored locations that are probably one place, written differently."""
    columns = "city", "latitude", "longitude"
    sites = _t(spark, folder, "poll_locations").select(F.lit("registry").alias("source"), F.col("site_code").alias("id"), *columns)
    stored = _t(spark, folder, "dw_location").select(F.lit("dimension").alias("source"), F.col("location_id").cast("string").alias("id"), *columns)
    return places.same_place_candidates(sites.unionByName(stored), km=km, edits=edits)


def upsert_location_dimension(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Merge the registry into dim_location and swap the table atomically.

    Returns the merged dimension with the action taken for every id.
    """
    registry = _t(spark, folder, "poll_locations")
    if schema is None:
        schema, location = _private_schema(spark, "upsert")
        wh.create_warehouse(spark, schema, location)
        current = _t(spark, folder, "dw_location")
    else:
        location = fresh_dir(spark, "upsert-tables")
        current = spark.table(f"{schema}.dim_location")
    merged = ops.upsert_location_dimension(registry, current).checkpoint()
    dims = [f.name for f in DIM_LOCATION.fields]
    replace_table(spark, schema, "dim_location", merged.select(*dims), location)
    return merged


# ----------------------------------------------------------------- load


def resolved_lake(spark: SparkSession, folder: str, default_site: str | None) -> DataFrame:
    registry = _t(spark, folder, "poll_locations")
    dim_location = ops.build_location_dimension(registry, _t(spark, folder, "dw_location"))
    lake = ops.unloaded_lake(_t(spark, folder, "lake_readings"), _t(spark, folder, "dw_measurement"))
    pair = ops.default_coordinates(registry, _default_site(spark, folder, default_site))
    return ops.resolve_lake(lake, dim_location, pair)


def warehouse_rejects(spark: SparkSession, folder: str, default_site: str | None = None) -> DataFrame:
    """Lake rows of not-yet-loaded files that the load refuses, with reasons."""
    return ops.warehouse_rejects(resolved_lake(spark, folder, default_site))


def load_into(
    spark: SparkSession,
    schema: str,
    lake: DataFrame,
    registry: DataFrame,
    default_site: str | None,
    loaded_at: Column | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Load new lake files into ``schema``; returns the facts written.

    A fact whose measure_id an earlier load wrote is written only if its
    source file sorts first, and then takes the older row's place, so files
    may arrive in any order.  ``stored`` holds facts kept outside the schema:
    they count as loaded and are read where they lie, never copied or changed.
    Everything the load derives from the warehouse is checkpointed before
    the first write, since the writes change what those tables hold.
    Order: dim_time, dim_location, rejects, fact, then the load log.
    """
    wh.create_warehouse(spark, schema)
    wh.create_table(spark, schema, "load_rejects", wh.LOAD_REJECTS, "Lake rows refused by a load")
    wh.create_table(spark, schema, "load_log", wh.LOAD_LOG, "Lake files considered by a load")
    dim_time = spark.table(f"{schema}.dim_time")
    dim_location = spark.table(f"{schema}.dim_location")
    fact = spark.table(f"{schema}.fact_measurement")
    known = fact if stored is None else fact.unionByName(stored.select(*FACT_COLUMNS))
    done = spark.table(f"{schema}.load_log").select("source_file")
    fresh = ops.unloaded_lake(lake, known).join(done, "source_file", "left_anti").checkpoint()
    locations = ops.build_location_dimension(registry, dim_location).checkpoint()
    pair = ops.default_coordinates(registry, default_site)
    resolved = ops.resolve_lake(fresh, locations, pair).checkpoint()
    facts = ops.winning_facts(ops.load_facts(resolved, loaded_at).checkpoint(), known).checkpoint()
    hours = ops.time_dimension(
        facts.select(F.to_timestamp(F.col("time_id").cast("string"), "yyyyMMddHH").alias("hour_start"))
    ).join(dim_time.select("time_id"), "time_id", "left_anti").checkpoint()
    log = fresh.select("source_file").distinct().withColumn("loaded_at", F.current_timestamp()).checkpoint()

    hours.write.insertInto(f"{schema}.dim_time")
    locations.filter("is_new").drop("is_new").write.insertInto(f"{schema}.dim_location")
    ops.warehouse_rejects(resolved).write.insertInto(f"{schema}.load_rejects")
    _write_facts(spark, schema, fact, facts)
    log.write.insertInto(f"{schema}.load_log")
    return facts


def _write_facts(spark: SparkSession, schema: str, fact: DataFrame, new: DataFrame) -> None:
    """Append ``new`` in files that each cover a range of hours and places, so
    that filters on them skip files.  The table is written anew only when a
    new fact replaces one that it holds."""
    ordered = new.select(*FACT_COLUMNS).orderBy("time_id", "location_id")
    ids = new.select("measure_id")
    if fact.join(ids, "measure_id", "left_semi").isEmpty():
        ordered.write.insertInto(f"{schema}.fact_measurement")
        return
    rest = fact.join(ids, "measure_id", "left_anti").select(*FACT_COLUMNS)
    rows = rest.unionByName(ordered).orderBy("time_id", "location_id")
    replace_table(spark, schema, "fact_measurement", rows, fresh_dir(spark, "fact-tables"))


def _seeded_warehouse(spark: SparkSession, folder: str, label: str, schema: str | None = None) -> str:
    """A warehouse schema holding the stored warehouse's dimension and fact."""
    if schema is None:
        schema, location = _private_schema(spark, label)
    else:
        location = fresh_dir(spark, f"{label}-warehouse")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{location}'")
    wh.adopt_table(spark, schema, "dim_location", _t(spark, folder, "dw_location"))
    wh.adopt_table(spark, schema, "fact_measurement", _t(spark, folder, "dw_measurement"))
    return schema


def load_warehouse(
    spark: SparkSession, folder: str, default_site: str | None = None, schema: str | None = None
) -> DataFrame:
    """Load the lake files not yet in the warehouse; returns the new facts."""
    if schema is None:
        schema, location = _private_schema(spark, "load")
    else:
        location = fresh_dir(spark, "load-warehouse")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{location}'")
    wh.adopt_table(spark, schema, "dim_location", _t(spark, folder, "dw_location"))
    return load_into(
        spark,
        schema,
        _t(spark, folder, "lake_readings"),
        _t(spark, folder, "poll_locations"),
        _default_site(spark, folder, default_site),
        stored=_t(spark, folder, "dw_measurement"),
    )


def recover_into(
    spark: SparkSession, schema: str, registry: DataFrame, default_site: str | None, stored: DataFrame | None = None
) -> DataFrame:
    """Add facts for the refused readings of ``schema`` whose coordinates were only rounded.

    They leave the table ``load_rejects``; all others stay in it.  A fact that
    the warehouse holds already, in the schema or in ``stored``, is not added
    again, so a run that broke off can be repeated.  Returns the new facts.
    """
    dims, fact = spark.table(f"{schema}.dim_location"), spark.table(f"{schema}.fact_measurement")
    pair = ops.default_coordinates(registry, default_site)
    tried = ops.match_rounded(spark.table(f"{schema}.load_rejects"), dims, pair).checkpoint()
    found = tried.where("location_id is not null").select(
        *LAKE_COLUMNS, "location_id", *ops.checked_measures()[0], F.array().cast("array<string>").alias("reasons")
    )
    known = fact.select("measure_id")
    if stored is not None:
        known = known.unionByName(stored.select("measure_id"))
    new = ops.load_facts(found).join(known, "measure_id", "left_anti").select(*FACT_COLUMNS).checkpoint()
    new.orderBy("time_id", "location_id").write.insertInto(f"{schema}.fact_measurement")
    left = tried.where("location_id is null").drop("location_id")
    replace_table(spark, schema, "load_rejects", left, fresh_dir(spark, "reject-tables"))
    return new


def recover_rejected_readings(
    spark: SparkSession, folder: str, default_site: str | None = None, schema: str | None = None
) -> DataFrame:
    """Load the warehouse, then rescue readings refused only for rounded coordinates; returns their facts."""
    schema = schema or _private_schema(spark, "recover")[0]
    site = _default_site(spark, folder, default_site)
    load_warehouse(spark, folder, site, schema)
    return recover_into(spark, schema, _t(spark, folder, "poll_locations"), site, _t(spark, folder, "dw_measurement"))


def rebuild_warehouse_from_topic(
    spark: SparkSession, folder: str, default_site: str | None = None, schema: str | None = None
) -> DataFrame:
    """Build the warehouse anew from the message topic, without the lake; returns the facts.

    A reading belongs to the registered place of its site.  Refused readings go
    to the table ``reading_rejects`` with their reasons.  ``schema`` must not
    hold a fact yet; its dimensions are written before the fact.
    """
    schema, location = (schema, fresh_dir(spark, "rebuilt-warehouse")) if schema else _private_schema(spark, "rebuild")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{location}'")
    registry = _t(spark, folder, "poll_locations")
    locations = ops.build_location_dimension(registry, _t(spark, folder, "dw_location")).drop("is_new").checkpoint()
    resolved = ops.resolve_sites(site_readings(spark, folder, default_site), registry, locations).checkpoint()
    facts = ops.load_facts(resolved, first_by=("site", "timestamp")).checkpoint()
    hours = ops.time_dimension(facts.select(F.to_timestamp(F.col("time_id").cast("string"), "yyyyMMddHH").alias("hour_start")))
    wh.adopt_table(spark, schema, "dim_time", hours)
    wh.adopt_table(spark, schema, "dim_location", locations)
    refused = resolved.where(F.size("reasons") > 0).select("site", "timestamp", *MEASURES, "reasons")
    replace_table(spark, schema, "reading_rejects", refused, location)
    wh.adopt_table(spark, schema, "fact_measurement", facts.orderBy("time_id", "location_id"))
    return facts


def create_warehouse_schema(spark: SparkSession, folder: str, schema: str = "weather_dw") -> DataFrame:
    """Create the warehouse schema and tables if absent; list them with row counts.

    A schema created here first takes over the stored warehouse's location
    dimension and fact as existing tables.
    """
    _seeded_warehouse(spark, folder, "create", schema)
    wh.create_warehouse(spark, schema)
    return wh.warehouse_inventory(spark, schema)


def export_warehouse_tables(
    spark: SparkSession, folder: str, default_site: str | None = None, target=None
) -> DataFrame:
    """Append the built dimensions and new facts to the target, dimensions
    first, and confirm the row counts read back."""
    if target is None:
        schema, location = _private_schema(spark, "export")
        wh.create_warehouse(spark, schema, location)
        target = wh.CatalogTarget(schema)
    lake = _t(spark, folder, "lake_readings")
    registry = _t(spark, folder, "poll_locations")
    existing = _t(spark, folder, "dw_location")
    dim_time = ops.build_time_dimension(lake).checkpoint()
    locations = ops.build_location_dimension(registry, existing).checkpoint()
    pair = ops.default_coordinates(registry, _default_site(spark, folder, default_site))
    resolved = ops.resolve_lake(ops.unloaded_lake(lake, _t(spark, folder, "dw_measurement")), locations, pair)
    facts = ops.load_facts(resolved).checkpoint()
    frames = [
        ("dim_time", dim_time),
        ("dim_location", locations.filter("is_new").drop("is_new")),
        ("fact_measurement", facts.select(*FACT_COLUMNS)),
    ]
    return wh.export_tables(spark, frames, target)


def write_by_date_and_place(facts: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write facts in a folder for each date, one location's facts side by side.

    Files cover ranges of dates and places, so a small date has one file and a
    large one is split by place; each file's row groups are sorted by place.
    """
    order = ["date", "location_id", "time_id"]
    files = max(1, -(-facts.count() // rows_per_file))
    ranged = facts.repartitionByRange(files, "date", "location_id").sortWithinPartitions(*order)
    ranged.write.partitionBy("date").parquet(path)


def reorganize_fact_table(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Store the warehouse's facts anew by date and place, each file's first load only.

    Facts without a real hour or a known location go to the table
    ``fact_quarantine`` with their problems.  Returns the new table,
    ``fact_by_date``; both are in ``schema``, which must not hold them yet.
    """
    base = fresh_dir(spark, "tidy-warehouse")
    schema = schema or _private_schema(spark, "tidy")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{base}'")
    kept, unresolved = ops.tidy_facts(_t(spark, folder, "dw_measurement"), _t(spark, folder, "dw_location"))
    unresolved.write.parquet(f"{base}/quarantine")
    spark.sql(f"CREATE TABLE `{schema}`.fact_quarantine USING parquet LOCATION '{base}/quarantine'")
    write_by_date_and_place(kept.checkpoint(), f"{base}/facts")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    spark.sql(f"CREATE TABLE `{schema}`.fact_by_date ({fields}) USING parquet PARTITIONED BY (date) LOCATION '{base}/facts'")
    spark.sql(f"MSCK REPAIR TABLE `{schema}`.fact_by_date")
    return spark.table(f"{schema}.fact_by_date").select(*kept.columns)


REORGANIZE_FACT_TABLE_SQL = """
WITH loads AS (SELECT source_file, min(loaded_at) AS first FROM dw_measurement GROUP BY source_file)
SELECT CAST(strptime(CAST(time_id AS VARCHAR), '%Y%m%d%H') AS DATE) AS date, f.*
FROM dw_measurement f LEFT JOIN loads l ON f.source_file = l.source_file
WHERE coalesce(f.loaded_at <= l.first, true)
  AND location_id IN (SELECT location_id FROM dw_location)
  AND strftime(try_strptime(CAST(time_id AS VARCHAR), '%Y%m%d%H'), '%Y%m%d%H') = CAST(time_id AS VARCHAR)
"""


# --------------------------------------------------------------- checks


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Declared keys of the warehouse and registry that occur more than once."""
    loc = _t(spark, folder, "dw_location")
    fact = _t(spark, folder, "dw_measurement")
    reg = _t(spark, folder, "poll_locations")
    return ops.check_unique(
        {
            "location_pk": (loc, ["location_id"]),
            "location_coords": (loc, ["latitude", "longitude"]),
            "measure_pk": (fact, ["measure_id"]),
            "site_pk": (reg, ["site_code"]),
            "site_coords": (reg, ["latitude", "longitude"]),
        }
    )


def check_fact_references(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose location or hour does not resolve."""
    return ops.check_references(_t(spark, folder, "dw_measurement"), _t(spark, folder, "dw_location"))


# -------------------------------------------------------------- reports


def _fact_loc(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, folder, "dw_measurement"), _t(spark, folder, "dw_location")


def hottest_readings_per_country(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ``k`` temperature facts per country."""
    return ops.hottest_per_country(*_fact_loc(spark, folder), k)


def daily_location_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily readings, temperature range and mean, humidity and rain per location."""
    return ops.daily_location_summary(*_fact_loc(spark, folder))


def monthly_location_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean daily high and low, mean temperature, wet hours and rain."""
    return ops.monthly_location_climate(*_fact_loc(spark, folder))


def seasonal_zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Seasons compared across zone types."""
    return ops.seasonal_zone_summary(*_fact_loc(spark, folder))


def star_query(
    spark: SparkSession,
    folder: str,
    dates: tuple[str, str] | None = ("2024-03-01", "2024-05-31"),
    box: tuple[float, float, float, float] | None = None,
    by: tuple[str, ...] = ("country", "date"),
) -> DataFrame:
    """Facts in a date range and coordinate box, aggregated by place and day."""
    return ops.star_query(*_fact_loc(spark, folder), dates, box, by)


def warehouse_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly readings rolled up city, region, country and overall."""
    return ops.monthly_rollup(*_fact_loc(spark, folder))


def load_audit(spark: SparkSession, folder: str, since: str | None = None) -> DataFrame:
    """Per source file: facts, loads, load times, sources and reload flag."""
    return ops.load_audit(_t(spark, folder, "dw_measurement"), since)


def lake_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Lake files against warehouse facts per file name."""
    return ops.lake_fact_reconciliation(
        _t(spark, folder, "lake_readings").select(*LAKE_COLUMNS), _t(spark, folder, "dw_measurement")
    )


# Reference SQL (DuckDB) for the jobs above, over tables registered under
# their names; time_id is read as yyyyMMddHH.
HOTTEST_READINGS_PER_COUNTRY_SQL = """
SELECT l.country, CAST(row_number() OVER w AS INTEGER) AS rank, f.measure_id, f.location_id,
       f.time_id, f.temperature
FROM dw_measurement f JOIN dw_location l USING (location_id)
WHERE f.temperature IS NOT NULL
WINDOW w AS (PARTITION BY l.country ORDER BY f.temperature DESC, f.measure_id)
QUALIFY rank <= 10
"""

DAILY_LOCATION_SUMMARY_SQL = """
SELECT f.location_id, CAST(try_strptime(CAST(f.time_id AS VARCHAR), '%Y%m%d%H') AS DATE) AS date,
       any_value(l.city) AS city, any_value(l.country) AS country, count(*) AS readings,
       min(f.temperature) AS temperature_min, max(f.temperature) AS temperature_max,
       avg(CAST(f.temperature AS DOUBLE)) AS temperature_avg,
       avg(CAST(f.humidity AS DOUBLE)) AS humidity_avg,
       CAST(sum(f.rain_intensity) AS DECIMAL(18, 3)) AS rain_total
FROM dw_measurement f JOIN dw_location l USING (location_id) GROUP BY 1, 2
"""

SEASONAL_ZONE_SUMMARY_SQL = """
SELECT CASE WHEN (f.time_id // 10000) % 100 IN (12, 1, 2) THEN 'Hiver'
            WHEN (f.time_id // 10000) % 100 IN (3, 4, 5) THEN 'Printemps'
            WHEN (f.time_id // 10000) % 100 IN (6, 7, 8) THEN 'Été'
            ELSE 'Automne' END AS season,
       l.zone_type, count(*) AS readings, count(DISTINCT f.location_id) AS locations,
       avg(CAST(f.temperature AS DOUBLE)) AS temperature_avg,
       avg(CAST(f.humidity AS DOUBLE)) AS humidity_avg,
       avg(CAST(f.rain_intensity AS DOUBLE)) AS rain_avg
FROM dw_measurement f JOIN dw_location l USING (location_id) GROUP BY 1, 2
"""

LOAD_AUDIT_SQL = """
SELECT source_file, count(*) AS facts, count(DISTINCT loaded_at) AS loads,
       min(timezone('UTC', loaded_at)) AS first_loaded, max(timezone('UTC', loaded_at)) AS last_loaded,
       count(*) FILTER (WHERE loaded_at IS NULL) AS null_loaded_at,
       list_sort(list_distinct(list(api_source) FILTER (WHERE api_source IS NOT NULL))) AS api_sources,
       count(DISTINCT loaded_at) > 1 AS reloaded
FROM dw_measurement GROUP BY 1
"""

LAKE_FACT_RECONCILIATION_SQL = """
WITH l AS (SELECT source_file, count(*) AS n FROM lake_readings WHERE source_file IS NOT NULL GROUP BY 1),
f AS (SELECT source_file, count(*) AS n FROM dw_measurement WHERE source_file IS NOT NULL GROUP BY 1)
SELECT coalesce(l.source_file, f.source_file) AS source_file, coalesce(l.n, 0) AS lake_rows,
       coalesce(f.n, 0) AS fact_rows,
       CASE WHEN coalesce(f.n, 0) = 0 THEN 'not_loaded'
            WHEN coalesce(l.n, 0) = 0 THEN 'gone_from_lake' ELSE 'loaded' END AS status
FROM l FULL OUTER JOIN f ON l.source_file = f.source_file
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'location_pk' AS check_name, CAST(location_id AS VARCHAR) AS key_value, count(*) AS rows
FROM dw_location WHERE location_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'location_coords', CAST(latitude AS VARCHAR) || '|' || CAST(longitude AS VARCHAR), count(*)
FROM dw_location WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'measure_pk', CAST(measure_id AS VARCHAR), count(*)
FROM dw_measurement WHERE measure_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'site_pk', site_code, count(*)
FROM poll_locations WHERE site_code IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'site_coords', CAST(latitude AS VARCHAR) || '|' || CAST(longitude AS VARCHAR), count(*)
FROM poll_locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

REGISTRY_REJECTS_SQL = """
WITH f AS (
  SELECT latitude, longitude, min(site_code) AS first_site FROM poll_locations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT p.site_code, list_sort(list_filter([
    CASE WHEN p.latitude IS NULL THEN 'null_latitude' END,
    CASE WHEN p.longitude IS NULL THEN 'null_longitude' END,
    CASE WHEN p.latitude NOT BETWEEN -90 AND 90 THEN 'latitude_range' END,
    CASE WHEN p.longitude NOT BETWEEN -180 AND 180 THEN 'longitude_range' END,
    CASE WHEN p.city IS NULL THEN 'null_city' END,
    CASE WHEN length(p.city) > 100 THEN 'city_length' END,
    CASE WHEN p.country IS NULL THEN 'null_country' END,
    CASE WHEN length(p.country) > 100 THEN 'country_length' END,
    CASE WHEN length(p.region) > 100 THEN 'region_length' END,
    CASE WHEN length(p.zone_type) > 20 THEN 'zone_length' END,
    CASE WHEN p.site_code > f.first_site THEN 'shared_pair' END], lambda x: x IS NOT NULL)) AS reasons
  FROM poll_locations p LEFT JOIN f ON p.latitude = f.latitude AND p.longitude = f.longitude)
SELECT site_code, reasons FROM r WHERE len(reasons) > 0
"""

BUILD_TIME_DIMENSION_SQL = """
WITH h AS (SELECT DISTINCT date_trunc('hour', timezone('UTC', "timestamp")) AS hour_start
           FROM lake_readings WHERE "timestamp" IS NOT NULL)
SELECT CAST(strftime(hour_start, '%Y%m%d%H') AS INTEGER) AS time_id, CAST(hour_start AS DATE) AS date,
       CAST(year(hour_start) AS INTEGER) AS year, CAST(month(hour_start) AS INTEGER) AS month,
       CAST(day(hour_start) AS INTEGER) AS day, CAST(hour(hour_start) AS INTEGER) AS hour,
       CAST(isodow(hour_start) AS INTEGER) AS weekday,
       ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(hour_start)]
         AS day_name,
       ['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre',
        'Octobre', 'Novembre', 'Décembre'][month(hour_start)] AS month_name,
       ['Hiver', 'Hiver', 'Printemps', 'Printemps', 'Printemps', 'Été', 'Été', 'Été', 'Automne',
        'Automne', 'Automne', 'Hiver'][month(hour_start)] AS season,
       hour_start
FROM h
"""

MONTHLY_LOCATION_CLIMATE_SQL = """
WITH f AS (
  SELECT f.*, CAST(try_strptime(CAST(f.time_id AS VARCHAR), '%Y%m%d%H') AS DATE) AS date
  FROM dw_measurement f JOIN dw_location l USING (location_id)),
d AS (
  SELECT location_id, date, count(*) AS n, count(temperature) AS n_t,
         max(CAST(temperature AS DOUBLE)) AS hi, min(CAST(temperature AS DOUBLE)) AS lo
  FROM f GROUP BY 1, 2),
m AS (
  SELECT location_id, CAST(date_trunc('month', date) AS DATE) AS month,
         count(*) FILTER (WHERE n_t > 0) AS days, avg(hi) AS mean_daily_max, avg(lo) AS mean_daily_min
  FROM d GROUP BY 1, 2)
SELECT m.location_id, m.month, count(*) AS readings, any_value(m.days) AS days,
       any_value(m.mean_daily_max) AS mean_daily_max, any_value(m.mean_daily_min) AS mean_daily_min,
       avg(CAST(f.temperature AS DOUBLE)) AS temperature_avg,
       count(DISTINCT f.time_id) FILTER (WHERE f.rain_intensity > 0) AS wet_hours,
       CAST(sum(f.rain_intensity) AS DECIMAL(18, 3)) AS rain_total
FROM f JOIN m ON f.location_id = m.location_id AND CAST(date_trunc('month', f.date) AS DATE) = m.month
GROUP BY 1, 2
"""

STAR_QUERY_SQL = """
SELECT l.country, CAST(try_strptime(CAST(f.time_id AS VARCHAR), '%Y%m%d%H') AS DATE) AS date,
       count(*) AS readings, avg(CAST(f.temperature AS DOUBLE)) AS temperature_avg,
       min(f.temperature) AS temperature_min, max(f.temperature) AS temperature_max,
       avg(CAST(f.humidity AS DOUBLE)) AS humidity_avg,
       CAST(sum(f.rain_intensity) AS DECIMAL(18, 3)) AS rain_total
FROM dw_measurement f JOIN dw_location l USING (location_id)
WHERE CAST(try_strptime(CAST(f.time_id AS VARCHAR), '%Y%m%d%H') AS DATE)
      BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'
GROUP BY 1, 2
"""

WAREHOUSE_MONTHLY_ROLLUP_SQL = """
WITH f AS (
  SELECT l.country, l.region, l.city,
         CAST(date_trunc('month', try_strptime(CAST(f.time_id AS VARCHAR), '%Y%m%d%H')) AS DATE) AS month,
         f.temperature, f.rain_intensity
  FROM dw_measurement f JOIN dw_location l USING (location_id))
SELECT CAST(CASE grouping(country, region, city, month)
              WHEN 0 THEN 4 WHEN 2 THEN 3 WHEN 6 THEN 2 WHEN 14 THEN 1 ELSE 0 END AS INTEGER) AS level,
       country, region, city, month, count(*) AS readings,
       avg(CAST(temperature AS DOUBLE)) AS temperature_avg,
       CAST(sum(rain_intensity) AS DECIMAL(18, 3)) AS rain_total
FROM f
GROUP BY GROUPING SETS ((country, region, city, month), (country, region, month), (country, month), (month), ())
"""

CHECK_FACT_REFERENCES_SQL = """
WITH f AS (
  SELECT f.measure_id, f.location_id, f.time_id, l.location_id IS NULL AS missing,
         coalesce(strftime(try_strptime(CAST(f.time_id AS VARCHAR), '%Y%m%d%H'), '%Y%m%d%H')
                  <> CAST(f.time_id AS VARCHAR), true) AS bad_time
  FROM dw_measurement f LEFT JOIN (SELECT DISTINCT location_id FROM dw_location) l USING (location_id))
SELECT measure_id, location_id, time_id,
       list_sort(list_filter([CASE WHEN missing THEN 'missing_location' END,
                              CASE WHEN bad_time THEN 'invalid_time' END], lambda x: x IS NOT NULL))
         AS problems
FROM f WHERE missing OR bad_time
"""

BUILD_LOCATION_DIMENSION_SQL = """
WITH cand AS (
  SELECT * FROM poll_locations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
chosen AS (SELECT DISTINCT ON (latitude, longitude) * FROM cand ORDER BY latitude, longitude, site_code),
ok AS (
  SELECT * FROM chosen
  WHERE city IS NOT NULL AND length(city) <= 100 AND country IS NOT NULL AND length(country) <= 100
    AND (region IS NULL OR length(region) <= 100) AND (zone_type IS NULL OR length(zone_type) <= 20)),
new AS (SELECT ok.* FROM ok ANTI JOIN dw_location d USING (latitude, longitude))
SELECT location_id, city, region, country, latitude, longitude, zone_type, false AS is_new FROM dw_location
UNION ALL
SELECT CAST((SELECT max(location_id) FROM dw_location) + row_number() OVER (ORDER BY latitude, longitude)
            AS INTEGER), city, region, country, latitude, longitude, zone_type, true
FROM new
"""

UPSERT_LOCATION_DIMENSION_SQL = """
WITH cand AS (
  SELECT * FROM poll_locations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
chosen AS (SELECT DISTINCT ON (latitude, longitude) * FROM cand ORDER BY latitude, longitude, site_code),
ok AS (
  SELECT * FROM chosen
  WHERE city IS NOT NULL AND length(city) <= 100 AND country IS NOT NULL AND length(country) <= 100
    AND (region IS NULL OR length(region) <= 100) AND (zone_type IS NULL OR length(zone_type) <= 20)),
merged AS (
  SELECT d.location_id,
         CASE WHEN ok.site_code IS NULL THEN d.city ELSE ok.city END AS city,
         CASE WHEN ok.site_code IS NULL THEN d.region ELSE ok.region END AS region,
         CASE WHEN ok.site_code IS NULL THEN d.country ELSE ok.country END AS country,
         d.latitude, d.longitude,
         CASE WHEN ok.site_code IS NULL THEN d.zone_type ELSE ok.zone_type END AS zone_type,
         CASE WHEN ok.site_code IS NOT NULL AND (ok.city IS DISTINCT FROM d.city
                   OR ok.region IS DISTINCT FROM d.region OR ok.country IS DISTINCT FROM d.country
                   OR ok.zone_type IS DISTINCT FROM d.zone_type) THEN 'updated' ELSE 'unchanged' END AS action
  FROM dw_location d LEFT JOIN ok USING (latitude, longitude)),
new AS (SELECT ok.* FROM ok ANTI JOIN dw_location d USING (latitude, longitude))
SELECT * FROM merged
UNION ALL
SELECT CAST((SELECT max(location_id) FROM dw_location) + row_number() OVER (ORDER BY latitude, longitude)
            AS INTEGER), city, region, country, latitude, longitude, zone_type, 'inserted'
FROM new
"""

WAREHOUSE_REJECTS_SQL = """
WITH loaded AS (SELECT DISTINCT source_file FROM dw_measurement WHERE source_file IS NOT NULL),
lake AS (SELECT * FROM lake_readings WHERE source_file NOT IN (SELECT source_file FROM loaded)),
rec AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages WHERE topic = 'weather_obs'),
site AS (SELECT decode(key) AS s FROM rec WHERE key IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, s LIMIT 1),
dflt AS (SELECT latitude, longitude FROM poll_locations WHERE site_code = (SELECT s FROM site)),
cand AS (
  SELECT * FROM poll_locations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
chosen AS (SELECT DISTINCT ON (latitude, longitude) * FROM cand ORDER BY latitude, longitude, site_code),
ok AS (
  SELECT * FROM chosen
  WHERE city IS NOT NULL AND length(city) <= 100 AND country IS NOT NULL AND length(country) <= 100
    AND (region IS NULL OR length(region) <= 100) AND (zone_type IS NULL OR length(zone_type) <= 20)),
dim AS (SELECT latitude, longitude FROM dw_location UNION SELECT latitude, longitude FROM ok),
r AS (
  SELECT l.*,
         CASE WHEN l.latitude IS NULL AND l.longitude IS NULL THEN (SELECT latitude FROM dflt)
              ELSE try_cast(CAST(l.latitude AS VARCHAR) AS DECIMAL(10,8)) END AS lat,
         CASE WHEN l.latitude IS NULL AND l.longitude IS NULL THEN (SELECT longitude FROM dflt)
              ELSE try_cast(CAST(l.longitude AS VARCHAR) AS DECIMAL(11,8)) END AS lon
  FROM lake l),
j AS (
  SELECT r.*, d.latitude IS NOT NULL AS known
  FROM r LEFT JOIN dim d ON r.lat = d.latitude AND r.lon = d.longitude),
c AS (
  SELECT temperature, humidity, windSpeed, cloudCover, rainIntensity,
         timezone('UTC', "timestamp") AS "timestamp", latitude, longitude, source_file,
         list_sort(list_filter([
    CASE WHEN "timestamp" IS NULL THEN 'null_time' END,
    CASE WHEN NOT known THEN 'unknown_location' END,
    CASE WHEN isnan(temperature) OR isinf(temperature) THEN 'temperature_invalid' END,
    CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) AND NOT isinf(temperature)
              AND try_cast(CAST(temperature AS VARCHAR) AS DECIMAL(5,2)) IS NULL THEN 'temperature_overflow' END,
    CASE WHEN isnan(humidity) OR isinf(humidity) THEN 'humidity_invalid' END,
    CASE WHEN humidity IS NOT NULL AND NOT isnan(humidity) AND NOT isinf(humidity)
              AND try_cast(CAST(humidity AS VARCHAR) AS DECIMAL(5,2)) IS NULL THEN 'humidity_overflow' END,
    CASE WHEN isnan(windSpeed) OR isinf(windSpeed) THEN 'wind_speed_invalid' END,
    CASE WHEN windSpeed IS NOT NULL AND NOT isnan(windSpeed) AND NOT isinf(windSpeed)
              AND try_cast(CAST(windSpeed AS VARCHAR) AS DECIMAL(6,2)) IS NULL THEN 'wind_speed_overflow' END,
    CASE WHEN isnan(cloudCover) OR isinf(cloudCover) THEN 'cloud_cover_invalid' END,
    CASE WHEN cloudCover IS NOT NULL AND NOT isnan(cloudCover) AND NOT isinf(cloudCover)
              AND try_cast(CAST(cloudCover AS VARCHAR) AS DECIMAL(5,2)) IS NULL THEN 'cloud_cover_overflow' END,
    CASE WHEN isnan(rainIntensity) OR isinf(rainIntensity) THEN 'rain_intensity_invalid' END,
    CASE WHEN rainIntensity IS NOT NULL AND NOT isnan(rainIntensity) AND NOT isinf(rainIntensity)
              AND try_cast(CAST(rainIntensity AS VARCHAR) AS DECIMAL(8,3)) IS NULL THEN 'rain_intensity_overflow' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM j)
SELECT * FROM c WHERE len(reasons) > 0
"""

CREATE_WAREHOUSE_SCHEMA_SQL = """
SELECT 'weather_dw' AS schema_name, 'dim_location' AS table_name, count(*) AS rows FROM dw_location
UNION ALL SELECT 'weather_dw', 'dim_time', 0
UNION ALL SELECT 'weather_dw', 'fact_measurement', count(*) FROM dw_measurement
"""
