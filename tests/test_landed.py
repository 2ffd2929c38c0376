import gzip
import os
import resource

import pyarrow.parquet as pq


def test_text_round_trip_splits_and_blanks(spark, scratch):
    from logtally.plans.log_lines import counts_with_rejects
    from logtally.sources.text import read_lines, write_lines
    lines = ["[INFO] a\r", "[WARN] b\r[INFO] c", None, "", "[INFO] d\n"]
    folder = "file:" + os.path.join(scratch, "text")
    write_lines(spark.createDataFrame([(x,) for x in lines], "line STRING").coalesce(1), folder)
    back = sorted(r.line for r in read_lines(spark, folder).collect())
    assert back == sorted(["[INFO] a", "[WARN] b", "[INFO] c", "", "", "[INFO] d", ""])
    counts = {r.level: r["count"] for r in counts_with_rejects(read_lines(spark, folder)).collect()}
    assert counts == {"INFO": 3, "WARN": 1, None: 3}
