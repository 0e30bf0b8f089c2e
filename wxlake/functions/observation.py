"""Reading observations out of message values and API bodies.

Topic values are parsed with Spark's JSON reader against the fixed
six-field schema in permissive mode: a field that cannot become its type is
null while the rest of the row is kept; a value that is not one JSON object
(empty, truncated, an array, a leading byte-order mark, text after the
object, single quotes, an unquoted NaN) gives six nulls.
Numbers widen to float (``1e50`` becomes Infinity), quoted ``"NaN"`` and
``"Infinity"`` become those values, ISO-8601 times are shifted to UTC by
their offset (zone-less times are read as UTC), and a JSON integer time is
epoch seconds.  A time of day without a date gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.functions.jsonvalues import whole_json
from wxlake.schemas import MEASURES, OBSERVATION

CORRUPT = "_corrupt_record"

_OBSERVATION_WITH_CORRUPT = T.StructType(
    OBSERVATION.fields + [T.StructField(CORRUPT, T.StringType())]
)


def value_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def _readable(text: Column) -> Column:
    """Text for the JSON reader, which would give a time of day today's date;
    a mark before it makes that field unreadable instead."""
    return F.regexp_replace(whole_json(text), r'("timestamp"\s*:\s*"\s*)(T?\d{1,2}:)', "$1?$2")


def parse_observation(text: Column) -> Column:
    """Struct of the six observation fields parsed from JSON text."""
    return F.from_json(_readable(text), OBSERVATION, {"allowSingleQuotes": "false"})


def parse_observation_checked(text: Column) -> Column:
    """Like :func:`parse_observation`, plus ``_corrupt_record``, which is not
    null whenever some part of an object could not be read."""
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": CORRUPT}
    return F.from_json(_readable(text), _OBSERVATION_WITH_CORRUPT, options)


def observation_columns(parsed: Column) -> list[Column]:
    """The six fields of a parsed observation as top-level columns."""
    return [parsed[m].alias(m) for m in MEASURES] + [parsed["timestamp"].alias("timestamp")]


def site_of_key(key: Column, default_site: str | Column | None = None) -> Column:
    """Site code from a record key; keyless records belong to ``default_site``
    (a site code, or a column holding one)."""
    site = key.cast("string")
    if default_site is None:
        return site
    fallback = default_site if isinstance(default_site, Column) else F.lit(default_site)
    return F.coalesce(site, fallback)


# Body of a successful API response, as far as an observation needs it.
# Values are read as doubles with non-numeric tokens refused, so a quoted
# number, quoted "NaN" or any other text gives null for that field.
_BODY = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("time", T.StringType()),
                    T.StructField(
                        "values",
                        T.StructType([T.StructField(m, T.DoubleType()) for m in MEASURES]),
                    ),
                ]
            ),
        )
    ]
)


def parse_body(body: Column) -> Column:
    """Struct with ``data.time`` (text) and ``data.values.<measure>`` (double)."""
    return F.from_json(body, _BODY, {"allowNonNumericNumbers": "false"})


def body_observation(body: Column) -> list[Column]:
    """The five measures and the reading time text extracted from a body."""
    parsed = parse_body(body)
    return [parsed["data"]["values"][m].alias(m) for m in MEASURES] + [
        parsed["data"]["time"].alias("timestamp")
    ]


def encode_observation(*cols: str) -> Column:
    """One JSON object per row, nulls written out, as UTF-8 bytes."""
    names = list(cols) if cols else MEASURES + ["timestamp"]
    return F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"}).cast(
        "binary"
    )
