"""SparkSession setup, configuration and concurrency helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings are not required for correctness; the library runs in any session.
_RECOMMENDED_CONF = {
    # A single run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Wide tables generate methods too large to JIT-compile, which the JVM interprets at a fifth of the speed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "outskirts", config: Mapping[str, str] | None = None
) -> SparkSession:
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_RECOMMENDED_CONF, **(config or {})})
        .getOrCreate()
    )


@contextmanager
def session_config(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_config = {key: spark.conf.get(key, None) for key in config}
    for key, value in config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), action)
            for action in actions
        ]
        return [future.result() for future in futures]
