"""Jobs over stored API responses (table ``api_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlake.config import use_utc
from wxlake.operators import api as ops
from wxlake.sources.tables import read_table


def responses(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "api_responses")


def api_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per site, day and status code with their share of the day."""
    return ops.status_daily(responses(spark, folder))


def retry_outcomes(spark: SparkSession, folder: str, within_minutes: int = 10) -> DataFrame:
    """Retries counted by original and retry status."""
    return ops.retry_outcomes(responses(spark, folder), within_minutes)


def daily_poll_completeness(spark: SparkSession, folder: str, expected: int = 12) -> DataFrame:
    """Successful polls per site and day against the expected twelve."""
    return ops.poll_completeness(responses(spark, folder), expected)


def site_coverage(spark: SparkSession, folder: str, topic: str = "weather_obs") -> DataFrame:
    """Per site: registered or not, API requests and successes, topic records."""
    from wxlake.operators.topic import weather_records

    recs = weather_records(read_table(spark, folder, "topic_messages"), topic)
    return ops.site_coverage(read_table(spark, folder, "poll_locations"), responses(spark, folder), recs)


# Reference SQL (DuckDB) for the jobs above, over tables registered under
# their names; timestamps are read in UTC.
API_STATUS_DAILY_SQL = """
WITH c AS (
  SELECT site_code, CAST(timezone('UTC', requested_at) AS DATE) AS date, status_code,
         count(*) AS requests
  FROM api_responses GROUP BY 1, 2, 3)
SELECT site_code, date, status_code, requests,
       requests / sum(requests) OVER (PARTITION BY site_code, date) AS share
FROM c
"""

DAILY_POLL_COMPLETENESS_SQL = """
SELECT site_code, CAST(timezone('UTC', requested_at) AS DATE) AS date,
       count(*) FILTER (WHERE attempt = 1) AS requests,
       count(*) FILTER (WHERE attempt = 2) AS retries,
       count(*) FILTER (WHERE status_code = 200) AS ok,
       12 AS expected,
       least(count(*) FILTER (WHERE status_code = 200), 12) / 12.0 AS completeness
FROM api_responses GROUP BY 1, 2
"""

RETRY_OUTCOMES_SQL = """
WITH r AS (SELECT * FROM api_responses WHERE attempt = 2),
o AS (SELECT * FROM api_responses WHERE attempt = 1),
m AS (
  SELECT r.response_id, r.status_code AS r_status,
         arg_max(o.status_code, o.requested_at) AS o_status, count(o.response_id) AS n
  FROM r LEFT JOIN o
    ON o.site_code = r.site_code AND o.requested_at < r.requested_at
   AND o.requested_at >= r.requested_at - INTERVAL 10 MINUTE
  GROUP BY 1, 2)
SELECT CASE WHEN n = 0 THEN 'unmatched' ELSE coalesce(CAST(o_status AS VARCHAR), 'none') END
         AS original_status,
       coalesce(CAST(r_status AS VARCHAR), 'none') AS retry_status,
       count(*) AS retries
FROM m GROUP BY 1, 2
"""

SITE_COVERAGE_SQL = """
WITH reg AS (SELECT DISTINCT site_code FROM poll_locations),
api AS (SELECT site_code, count(*) AS requests, count(*) FILTER (WHERE status_code = 200) AS ok
        FROM api_responses GROUP BY 1),
rec AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages WHERE topic = 'weather_obs'),
top AS (SELECT decode(key) AS site_code, count(*) AS n FROM rec WHERE key IS NOT NULL GROUP BY 1),
codes AS (SELECT site_code FROM reg UNION SELECT site_code FROM api UNION SELECT site_code FROM top)
SELECT c.site_code, reg.site_code IS NOT NULL AS registered, coalesce(api.requests, 0) AS requests,
       coalesce(api.ok, 0) AS ok_responses, coalesce(top.n, 0) AS topic_records
FROM codes c LEFT JOIN reg USING (site_code) LEFT JOIN api USING (site_code) LEFT JOIN top USING (site_code)
"""
