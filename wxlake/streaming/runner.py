"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)

# Rows read by each micro-batch of the queries run here.
_rows_read: WeakKeyDictionary[StreamingQuery, dict[int, int]] = WeakKeyDictionary()


def _note_progress(query: StreamingQuery) -> None:
    """Take over the batch figures, of which Spark keeps only the latest."""
    seen = _rows_read.setdefault(query, {})
    for p in query.recentProgress:
        seen[p["batchId"]] = max(seen.get(p["batchId"], 0), p["numInputRows"])


def run(
    writer: DataStreamWriter,
    every: str = "5 seconds",
    duration: float | None = None,
    meanwhile: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Run a streaming query and stop it.

    ``duration`` None drains what is available (``availableNow``) and stops;
    otherwise micro-batches start every ``every`` for ``duration`` seconds,
    or until the query is stopped if that is infinite, and the one in progress
    then is finished first.  A failed query raises instead of being reported
    as a success.  ``meanwhile`` is called about once a second while it runs.
    """
    if duration is None:
        query, end = writer.trigger(availableNow=True).start(), math.inf
    else:
        query, end = writer.trigger(processingTime=every).start(), time.monotonic() + duration
    while (left := end - time.monotonic()) > 0 and not query.awaitTermination(min(left, 1.0)):
        _note_progress(query)
        if meanwhile:
            meanwhile()
    stop_between_batches(query)
    _note_progress(query)
    _raise_failure(query)
    return query


def _raise_failure(query: StreamingQuery) -> None:
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def stop_between_batches(query: StreamingQuery) -> None:
    """Stop ``query`` once the micro-batch in progress, if any, is finished."""

    def finished() -> int:
        last = query.lastProgress
        return last["batchId"] if last else -1

    before = finished()
    while query.isActive and query.status["isTriggerActive"] and finished() == before:
        time.sleep(0.05)
    query.stop()


def _batches(spark: SparkSession, folder: str) -> set[str]:
    """The micro-batches that a folder of a streaming checkpoint names."""
    try:
        files = spark.read.format("binaryFile").load(folder)
        return {row[0] for row in files.select(F.element_at(F.split("path", "/"), -1)).collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


class Consumer:
    """A streaming query that runs until it is told to stop.

    ``checkpoint`` is the writer's checkpoint folder.
    """

    def __init__(self, writer: DataStreamWriter, checkpoint: str, every: str = "5 seconds"):
        self._writer, self._checkpoint = writer, checkpoint
        self.query = writer.trigger(processingTime=every).start()

    def check(self) -> None:
        """Raise if the query has failed or ended by itself."""
        _raise_failure(self.query)
        if not self.query.isActive:
            raise RuntimeError("streaming query ended before it was told to stop")

    def stop(self) -> None:
        """Finish the micro-batch in progress, then stop; a failed query raises.

        A micro-batch may begin at the very moment of the stop.  The checkpoint
        shows it as planned but not committed, and it is then completed by one
        more run over what is available.
        """
        stop_between_batches(self.query)
        _raise_failure(self.query)
        spark = SparkSession.active()
        if _batches(spark, f"{self._checkpoint}/offsets") - _batches(spark, f"{self._checkpoint}/commits"):
            log.info("completing a micro-batch that began during the stop")
            run(self._writer)


def input_rows(query: StreamingQuery) -> int:
    """Rows read over all micro-batches of a query run by :func:`run`."""
    return sum(_rows_read.get(query, {}).values())


def with_retry(step, *, retries: int = 1, wait_seconds: float = 0.0, name: str = "step"):
    """Run ``step()``; after a failure wait and try again up to ``retries`` times."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
            log.warning("%s failed, retrying", name, exc_info=True)
            time.sleep(wait_seconds)
    return None
