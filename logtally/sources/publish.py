"""Delivery of ``{level,count}`` updates to the chart viewer over TCP.

Executors write, never the driver: each partition opens one connection, writes
its frames (two-byte length + modified UTF-8), flushes once and closes. A failed
write closes the connection and sends the latest frames, all that may not have
arrived, again on a new one, a bounded number of times, then fails the task so
Spark retries it.
Updates carry absolute counts, so a frame delivered twice leaves the viewer in
the same state: delivery is at least once.

Ordering: the viewer keeps the last frame per key, so one key's updates must not
race over different connections. Updates are partitioned by key and sorted by
count inside each partition. Per-record changelogs, where one key may hold a
third of the rows, are sent in two passes: all rows spread over every task, then
each key's largest count once more from a key-partitioned pass, which runs after
the first pass has finished and so always arrives last.
"""

from __future__ import annotations

import functools
import socket
import time
from collections import deque
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.frames import encode_frame, encode_frame_udf
from logtally.functions.messages import render_message
from logtally.shipping import ship_by_value
from logtally.sources.storage import filesystem_of

ship_by_value(__name__)

Connect = Callable[[], object]
"""Opens a connection: returns an object with ``write(bytes)``, ``flush()``, ``close()``."""

Viewer = Connect | str
"""Where updates go: a connection to open, or a folder that keeps the frames as a table."""

UNSURE_BYTES = 16 << 20
"""Frames kept for sending again: more than the buffers at both ends of a connection hold."""


class _SocketWriter:
    def __init__(self, host: str, port: int, timeout: float):
        self._sock = socket.create_connection((host, port), timeout=timeout)
        self._out = self._sock.makefile("wb")

    def write(self, data: bytes) -> None:
        self._out.write(data)

    def flush(self) -> None:
        self._out.flush()

    def close(self) -> None:
        try:
            self._out.close()
        finally:
            self._sock.close()


def tcp_connect(host: str, port: int, timeout: float = 30.0) -> Connect:
    """Connection factory for the viewer at ``host:port``."""
    return functools.partial(_SocketWriter, host, port, timeout)


def _send_partition(rows, connect: Connect, retries: int, backoff: float, unsure: int = UNSURE_BYTES) -> None:
    last, size, conn, failures = deque(), 0, None, 0

    def attempt(send) -> None:
        """Runs ``send``; after a failure sends all frames that may be lost on a new connection."""
        nonlocal conn, failures
        while True:
            try:
                if conn is None:
                    conn = connect()
                    for frame in last:
                        conn.write(frame)
                else:
                    send()
                    return
            except OSError:
                if conn is not None:
                    with suppress(OSError):
                        conn.close()
                conn, failures = None, failures + 1
                if failures > retries:
                    raise
                time.sleep(backoff * failures)

    def finish() -> None:
        conn.flush()
        conn.close()

    for row in rows:
        frame = encode_frame(row.message)
        attempt(lambda: conn.write(frame))
        last.append(frame)
        size += len(frame)
        while size - len(last[0]) >= unsure:
            size -= len(last.popleft())
    if last:
        attempt(finish)


def send_messages(messages: DataFrame, connect: Connect, retries: int = 3, backoff: float = 1.0) -> None:
    """Writes the ``message`` column of every row as one frame, per partition."""
    messages.select("message").foreachPartition(
        functools.partial(_send_partition, connect=connect, retries=retries, backoff=backoff))


def publish_totals(updates: DataFrame, connect: Connect, partitions: int | None = None,
                   retries: int = 3) -> None:
    """Sends one ``{level,count}`` frame per row, each key's frames in count order
    over a single connection."""
    msgs = updates.select("level", "count",
                          render_message(F.col("level"), F.col("count")).alias("message"))
    parts = [partitions] if partitions else []
    ordered = msgs.repartition(*parts, "level").sortWithinPartitions("level", "count")
    send_messages(ordered, connect, retries)


def publish_changelog(updates: DataFrame, connect: Connect, retries: int = 3) -> None:
    """Sends every update of a per-record changelog, then each key's largest count
    again, so the viewer ends on the right value whatever the interleaving."""
    msgs = updates.select(render_message(F.col("level"), F.col("count")).alias("message"))
    send_messages(msgs, connect, retries)
    finals = updates.groupBy("level").agg(F.max("count").alias("count"))
    publish_totals(finals, connect, retries=retries)


def _file_writer(folder: str, attempt_name: Callable[[], str]):
    filesystem, base = filesystem_of(folder)
    filesystem.create_dir(base, recursive=True)
    return filesystem.open_output_stream(f"{base}/{attempt_name()}")


def _unique_name() -> str:
    import uuid
    from pyspark import TaskContext
    ctx = TaskContext.get()
    part = ctx.partitionId() if ctx else 0
    return f"frames-{part:05d}-{uuid.uuid4().hex}.bin"


def file_connect(folder: str) -> Connect:
    """Connection factory that writes each connection's bytes to a new file in
    ``folder``: the frames exactly as the viewer would receive them, for audits
    and tests without a network."""
    return functools.partial(_file_writer, folder, _unique_name)


def publish_counts(updates: DataFrame, connect: Viewer, per_record: bool = False, retries: int = 3) -> None:
    """Sends ``level, count`` updates to the viewer: per-key totals (each key's
    frames in count order on one connection) or, with ``per_record``, a full
    changelog followed by each key's final count. In a folder, the frames are added to a
    Parquet table with a column ``frame``, once each."""
    if isinstance(connect, str):
        frames = encode_frame_udf(render_message(F.col("level"), F.col("count")))
        updates.select(frames.alias("frame")).write.mode("append").parquet(connect)
    elif per_record:
        publish_changelog(updates, connect, retries=retries)
    else:
        publish_totals(updates, connect, retries=retries)
