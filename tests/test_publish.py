import os

from logtally.functions.frames import decode_frame
from logtally.sources.publish import file_connect, publish_changelog, publish_totals


def _read_frames(folder):
    """Every frame of every captured connection, per connection in write order."""
    out = []
    for name in sorted(os.listdir(folder)):
        data = open(os.path.join(folder, name), "rb").read()
        i, frames = 0, []
        while i < len(data):
            n = int.from_bytes(data[i:i + 2], "big")
            frames.append(decode_frame(data[i:i + 2 + n]))
            i += 2 + n
        out.append(frames)
    return out


def test_totals_arrive_in_count_order_per_key(spark, scratch):
    updates = spark.createDataFrame([("INFO", 3), ("INFO", 1), ("WARN", 2), ("INFO", 2), ("错误", 1)],
                                    "level STRING, count BIGINT")
    publish_totals(updates, file_connect(scratch), partitions=3)
    connections = _read_frames(scratch)
    messages = [m for frames in connections for m in frames]
    assert sorted(messages) == sorted(["{INFO,3}", "{INFO,1}", "{WARN,2}", "{INFO,2}", "{错误,1}"])
    for frames in connections:
        info = [m for m in frames if m.startswith("{INFO,")]
        assert info == sorted(info)
    assert sum(1 for frames in connections if any(m.startswith("{INFO,") for m in frames)) == 1


def test_changelog_ends_on_the_largest_count(spark, scratch):
    rows = [("hot", i) for i in range(1, 201)] + [("cold", 1)]
    updates = spark.createDataFrame(rows, "level STRING, count BIGINT").repartition(4)
    publish_changelog(updates, file_connect(scratch))
    messages = [m for frames in _read_frames(scratch) for m in frames]
    assert len(messages) == len(rows) + 2
    assert messages.count("{hot,200}") == 2 and messages.count("{cold,1}") == 2


class _FlakyWriter:
    """Fails on its first write, then works: stands in for a dropped connection."""
    failures = {"left": 1}

    def __init__(self, sink):
        self.sink = sink

    def write(self, data):
        if self.failures["left"] > 0:
            self.failures["left"] -= 1
            raise OSError("connection reset")
        self.sink.append(data)

    def flush(self):
        pass

    def close(self):
        pass


def test_failed_write_reconnects_and_resends():
    from logtally.sources.publish import _send_partition
    from pyspark.sql import Row
    sink = []
    _send_partition([Row(message="{A,1}"), Row(message="{A,2}")], lambda: _FlakyWriter(sink), retries=2, backoff=0)
    assert [decode_frame(f) for f in sink] == ["{A,1}", "{A,2}"]


class _LosesLatest:
    """Takes frames until it breaks, and then loses what it had not flushed: the last two."""

    def __init__(self, sink, limit):
        self.sink, self.left = sink, limit

    def write(self, data):
        if not self.left:
            del self.sink[-2:]
            raise OSError("connection reset")
        self.left -= 1
        self.sink.append(data)

    def flush(self):
        pass

    def close(self):
        pass


def test_only_latest_frames_are_kept_and_sent_again():
    from logtally.sources.publish import _send_partition
    from pyspark.sql import Row
    sink, limits = [], iter([50, 1000])
    rows = (Row(message=f"{{A,{i}}}") for i in range(100, 200))
    _send_partition(rows, lambda: _LosesLatest(sink, next(limits)), retries=1, backoff=0, unsure=30)
    sent = [decode_frame(f) for f in sink]
    assert sorted(set(sent)) == [f"{{A,{i}}}" for i in range(100, 200)]
    assert sent[-1] == "{A,199}" and len(sent) <= 104


def test_queries_deliver_what_they_return(spark, odd, scratch):
    from logtally.plans.log_lines import file_update_messages, publish_update_frames
    sent = publish_update_frames(spark, odd, file_connect(f"{scratch}/totals")).collect()
    arrived = [m for frames in _read_frames(f"{scratch}/totals") for m in frames]
    assert sorted(arrived) == sorted(decode_frame(bytes(r.frame)) for r in sent) and sent
    messages = {r.message for r in file_update_messages(spark, odd, file_connect(f"{scratch}/all")).collect()}
    arrived = [m for frames in _read_frames(f"{scratch}/all") for m in frames]
    assert set(arrived) == messages and len(arrived) == len(messages) + len(sent)


def test_streams_deliver_their_updates(spark, scratch):
    from logtally.sources.tables import stream_parquet
    from logtally.streaming.jobs import run_key_counts
    spark.createDataFrame([("[A] x",), ("[A] y",), ("[B] z",)], "line string").write.parquet(f"{scratch}/lines")
    for per_record, expected in ((False, ["{A,2}", "{B,1}"]), (True, ["{A,1}", "{A,2}", "{A,2}", "{B,1}", "{B,1}"])):
        run_key_counts(stream_parquet(spark, f"{scratch}/lines", "line string"), f"{scratch}/work-{per_record}",
                       connect=file_connect(f"{scratch}/sent-{per_record}"), per_record=per_record)
        assert sorted(m for frames in _read_frames(f"{scratch}/sent-{per_record}") for m in frames) == expected
