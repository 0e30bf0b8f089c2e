"""The warehouse in Spark's catalog, and export to a relational target.

Spark's Parquet tables enforce no keys, so loads are append-only after an
anti-join, constraint checks run before the write, and the three tables
are written dimensions first: a fact never points at a row that is not yet
committed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.schemas import DIM_LOCATION, DIM_TIME, FACT_MEASUREMENT, LAKE

# The warehouse's tables with their schemas and descriptions.
TABLES = [
    ("dim_time", DIM_TIME, "Time dimension, one row per UTC hour"),
    ("dim_location", DIM_LOCATION, "Location dimension, one row per coordinate pair"),
    ("fact_measurement", FACT_MEASUREMENT, "Weather readings loaded from the lake"),
]

LOAD_REJECTS = T.StructType(LAKE.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])
LOAD_LOG = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _q(name: str) -> str:
    return f"`{name}`"


def table_exists(spark: SparkSession, schema: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{schema}.{table}")


def create_table(spark: SparkSession, schema: str, table: str, struct: T.StructType, comment: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_q(schema)}.{_q(table)} ({_ddl(struct)}) "
        f"USING parquet COMMENT '{comment}'"
    )


def create_warehouse(spark: SparkSession, schema: str = "weather_dw", location: str | None = None) -> None:
    """Create the schema and its three commented tables when absent.

    Existing tables and their rows are never dropped, replaced or truncated.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_q(schema)} COMMENT 'Weather star-schema warehouse'{where}"
    )
    for table, struct, comment in TABLES:
        create_table(spark, schema, table, struct, comment)


def adopt_table(spark: SparkSession, schema: str, table: str, rows: DataFrame) -> bool:
    """Create ``table`` holding ``rows`` when it does not exist yet.

    Brings an existing warehouse's contents under this catalog; a table that
    already exists is left as it is.  Returns whether rows were written.
    """
    if table_exists(spark, schema, table):
        return False
    struct = dict((t, s) for t, s, _ in TABLES)[table]
    comment = dict((t, c) for t, _, c in TABLES)[table]
    create_table(spark, schema, table, struct, comment)
    rows.select([F.col(f.name).cast(f.dataType) for f in struct.fields]).write.insertInto(
        f"{schema}.{table}"
    )
    return True


def warehouse_inventory(spark: SparkSession, schema: str = "weather_dw") -> DataFrame:
    """The schema's tables by name, with their row counts."""
    names = sorted(t.name for t in spark.catalog.listTables(schema) if not t.isTemporary)
    out = T.StructType(
        [
            T.StructField("schema_name", T.StringType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("rows", T.LongType()),
        ]
    )
    if not names:
        return spark.createDataFrame([], out)
    parts = [
        spark.table(f"{schema}.{n}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(schema).alias("schema_name"), F.lit(n).alias("table_name"), "rows")
        for n in names
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).orderBy("table_name")


@dataclass
class CatalogTarget:
    """Append into tables of a catalog schema."""

    schema: str

    def count(self, spark: SparkSession, table: str) -> int:
        return spark.table(f"{self.schema}.{table}").count()

    def append(self, df: DataFrame, table: str) -> None:
        df.write.insertInto(f"{self.schema}.{table}")


@dataclass
class JdbcTarget:
    """Append into tables of a relational database over JDBC.

    Connection settings come from the session configuration
    (``spark.wxlake.jdbc.url``, ``.user``, ``.password``, ``.driver``), never
    from data columns, and are not logged.
    """

    prefix: str = "spark.wxlake.jdbc"
    schema: str = "weather_dw"
    options: dict = field(default_factory=dict)

    def _props(self, spark: SparkSession) -> tuple[str, dict]:
        conf = spark.conf
        url = conf.get(f"{self.prefix}.url")
        props = {
            k: v
            for k, v in (
                ("user", conf.get(f"{self.prefix}.user", None)),
                ("password", conf.get(f"{self.prefix}.password", None)),
                ("driver", conf.get(f"{self.prefix}.driver", None)),
            )
            if v
        }
        props.update(self.options)
        return url, props

    def count(self, spark: SparkSession, table: str) -> int:
        url, props = self._props(spark)
        return spark.read.jdbc(url, f"{self.schema}.{table}", properties=props).count()

    def append(self, df: DataFrame, table: str) -> None:
        url, props = self._props(df.sparkSession)
        df.write.jdbc(url, f"{self.schema}.{table}", mode="append", properties=props)


def export_tables(spark: SparkSession, frames: list[tuple[str, DataFrame]], target) -> DataFrame:
    """Append each (table, rows) to ``target`` in order and read back counts.

    Frames should be given dimensions first; a failing table raises and
    stops the export before any later table (the fact) is written.
    """
    results = []
    for table, df in frames:
        written = df.count()
        before = target.count(spark, table)
        target.append(df, table)
        after = target.count(spark, table)
        results.append((table, written, after - before))
    return spark.createDataFrame(results, "table_name string, written bigint, read_back bigint")
