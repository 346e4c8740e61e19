"""SparkSession setup for the CLI and tests, with helpers for temporary config overrides and temp views."""

import re
import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # Row-level joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A monthly run compiles more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_TEMP_VIEW_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings; `master` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("claimbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with ExitStack() as stack:
        for key, value in changes.items():
            previous_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
        yield


class SharedSettings:
    """Reference-counted session config overrides, shared across threads and reverted when the last context exits."""

    def __init__(self, changes: Mapping[str, str]):
        self._changes = changes
        self._lock = threading.Lock()
        self._holders: Counter[SparkSession] = Counter()
        self._undo: dict[SparkSession, ExitStack] = {}

    @contextmanager
    def held(self, spark: SparkSession) -> Iterator[None]:
        """Keep the overrides applied to `spark` for the duration of the context."""
        with self._lock:
            if not self._holders[spark]:
                self._undo[spark] = ExitStack()
                self._undo[spark].enter_context(changed_settings(spark, self._changes))
            self._holders[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._holders[spark] -= 1
                if not self._holders[spark]:
                    del self._holders[spark]
                    self._undo.pop(spark).close()


def run_sql(
    spark: SparkSession,
    statement: str,
    names: Collection[str],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Run a SQL statement, resolving the tables in `names` with `read_table`. Querying files by path is disabled.

    The temp views exist only during analysis, which runs under a lock so other statements cannot access them.
    """
    tokens = set(re.findall(r"\w+", statement.lower()))
    tables = {name: read_table(name) for name in names if name.lower() in tokens}
    with _TEMP_VIEW_LOCK, changed_settings(
        spark, {"spark.sql.runSQLOnFiles": "false"}
    ), ExitStack() as stack:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(statement)
