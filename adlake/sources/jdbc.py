"""Relational targets over JDBC: truncate and reload, keeping the table's definition.

Connection settings come from the environment: ``JDBC_URL``, ``JDBC_USER``, ``JDBC_PASSWORD`` and
optionally ``JDBC_DRIVER``. Rows should already be checked and rounded (see
:mod:`adlake.operators.contract`), so the database stores exactly what was validated.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# Throttled second attempt: smaller insert batches over fewer connections.
RETRY_BATCH_SIZE = 1000
RETRY_CONNECTIONS = 4


def connection_from_env(env=os.environ) -> tuple[str, dict[str, str]]:
    url = env["JDBC_URL"]
    props = {"user": env.get("JDBC_USER", ""), "password": env.get("JDBC_PASSWORD", "")}
    if env.get("JDBC_DRIVER"):
        props["driver"] = env["JDBC_DRIVER"]
    return url, props


def _write(df: DataFrame, url: str, table: str, props: dict[str, str], mode: str, **options: str) -> None:
    writer = df.write.mode(mode).option("truncate", "true")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.jdbc(url, table, properties=props)


def reload_table(df: DataFrame, table: str, mode: str = "overwrite", url: str | None = None, props: dict[str, str] | None = None) -> None:
    """Empty ``table`` (truncate, not drop) and insert ``df``.

    After a failed attempt an ``overwrite`` is retried once with smaller batches and fewer
    connections; since overwrite truncates first, the retry cannot double rows. An ``append`` is
    never retried, because partitions of the failed attempt may already have committed.
    """
    if url is None:
        url, props = connection_from_env()
    try:
        _write(df, url, table, props or {}, mode)
    except Exception as first:
        if mode != "overwrite":
            raise
        log.warning("write to %s failed (%s); retrying with batches of %d over %d connections", table, first, RETRY_BATCH_SIZE, RETRY_CONNECTIONS)
        _write(df, url, table, props or {}, mode, batchsize=str(RETRY_BATCH_SIZE), numPartitions=str(RETRY_CONNECTIONS))
