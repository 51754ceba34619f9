"""Alert log records in GELF 1.1 form: JSON lines, and optional delivery.

Each window gives two debug-level records, one per detection module. Records
are written as JSON lines partitioned by capture (each run in a new folder), and can additionally be delivered to a GELF TCP input with
one connection per partition; delivery runs on the executors, not the
driver.
"""

from __future__ import annotations

import socket
from typing import Callable, Iterable

from pyspark.sql import DataFrame

from flowlens.operators import alerts as A

RECORD_COLUMNS = ("capture_id", "window_start", "module", "version", "host", "short_message", "level", "timestamp")


def records(alerts: DataFrame, host: str = "flowlens") -> DataFrame:
    """GELF records of detection rows (``class_message`` and ``binary_message``)."""
    return A.gelf_records(alerts, host).select(*RECORD_COLUMNS)


def write_json_lines(recs: DataFrame, path: str) -> None:
    """Write records as GELF JSON lines, one folder per capture, at a new ``path``."""
    recs.select("capture_id", A.gelf_json(recs).alias("value")).hint("rebalance", "capture_id").write.partitionBy(
        "capture_id"
    ).text(path)


def tcp_transport(host: str, port: int, timeout: float = 10.0) -> Callable[[Iterable[str]], None]:
    """A transport that sends null-terminated GELF frames over one TCP connection."""

    def send(messages: Iterable[str]) -> None:
        with socket.create_connection((host, port), timeout=timeout) as conn:
            for m in messages:
                conn.sendall(m.encode("utf-8") + b"\0")

    return send


def deliver(recs: DataFrame, transport: Callable[[Iterable[str]], None]) -> None:
    """Hand every record's JSON to ``transport``, once per partition.

    Delivery is at least once: a task retried after a lost executor sends its
    partition again. The JSON lines written by :func:`write_json_lines` are
    the exactly-once record of a run.
    """
    payload = recs.select(A.gelf_json(recs).alias("json"))

    def per_partition(rows):
        transport(r.json for r in rows)

    payload.foreachPartition(per_partition)

