"""Raw log lines as a typed table by day, which analysts query without patterns.

A text line starts with the time it was written and a level in brackets; other lines are JSON
objects with ``ts`` and ``level``. What is neither goes to a table of rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.plans.log_lines import log_lines
from logtally.session import new_work_dir

PLACE = ["host", "file_path", "line_no"]
"""Columns that tell a line from all others."""

TIME = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}"
TABLE_SCHEMA = ("host STRING, file_path STRING, line_no BIGINT, written_at TIMESTAMP, level STRING, service STRING, "
                "user STRING, status BIGINT, latency_ms BIGINT, message STRING, day DATE")
REJECTS_SCHEMA = "host STRING, file_path STRING, line_no BIGINT, line STRING"


def _field(name: str) -> Column:
    """What follows ``name=`` up to white space, null without it."""
    return F.get(F.regexp_extract_all("text", F.lit(rf"{name}=(\S*)"), 1), F.lit(0))


def _number(name: str) -> Column:
    value = _field(name)
    return F.when(value.rlike(r"\A[0-9]{1,9}\z"), value).try_cast("bigint")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with the columns of the table; ``written_at`` is null for those that are neither text nor JSON lines."""
    head = rf"\A({TIME}) \[([^\]]*)\]"
    is_text = F.col("line").rlike(head)
    # As the only element of an array, an object followed by anything else is no JSON.
    one_object = F.when(F.col("line").rlike(r"(?s)\A\s*\{.*\}\s*\z"), F.concat(F.lit("["), "line", F.lit("]")))
    json = F.when(F.json_array_length(one_object) == 1, F.try_parse_json(one_object))
    split = lines.withColumn("json", json).withColumn("text", F.when(is_text, F.col("line")))

    def member(name: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get("json", f"$[0].{name}", "variant"))
        return F.when(kind == "STRING", F.try_variant_get("json", f"$[0].{name}", "string"))

    ts, json_level = member("ts"), member("level")
    time = F.when(is_text, F.regexp_extract("line", head, 1)).when(json_level.isNotNull() & ts.rlike(rf"\A{TIME}\z"), ts)
    written = F.concat(time, F.lit("Z")).try_cast("timestamp")
    level = F.trim(F.coalesce(F.when(is_text, F.regexp_extract("line", head, 2)), json_level))
    message = F.get(F.regexp_extract_all("text", F.lit(r"(?s)\A.*?msg=(.*?)\r?\z"), 1), F.lit(0))
    return split.select(
        *PLACE, "line", written.alias("written_at"), level.alias("level"), _field("svc").alias("service"),
        _field("user").alias("user"), _number("status").alias("status"), _number("latency_ms").alias("latency_ms"),
        F.coalesce(message, F.try_variant_get("json", "$[0].msg", "string")).alias("message"),
        F.date_from_unix_date(F.floor(F.unix_micros(written) / 86_400_000_000).cast("int")).alias("day"))


def _append(rows: DataFrame, folder: str, schema: str, partition_by: list[str]) -> None:
    """Adds the rows whose line is not in the table yet; the table keeps the first of repeated lines."""
    spark = rows.sparkSession
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(folder)
    known = spark.read.schema(schema).parquet(folder).select(PLACE)
    rows.dropDuplicates(PLACE).join(known, PLACE, "left_anti").select(spark.createDataFrame([], schema).columns) \
        .write.mode("append").partitionBy(*partition_by).parquet(folder)


def load_log_table(lines: DataFrame, folder: str) -> DataFrame:
    """Adds log lines to the table in ``folder``, partitioned by UTC day, and rejects to a table of their own.

    Returns the table. Lines that were loaded before add nothing.
    """
    parsed = parsed_lines(lines)
    _append(parsed.where("written_at IS NOT NULL"), f"{folder}/lines", TABLE_SCHEMA, ["day"])
    _append(parsed.where("written_at IS NULL"), f"{folder}/rejects", REJECTS_SCHEMA, [])
    return lines.sparkSession.read.schema(TABLE_SCHEMA).parquet(f"{folder}/lines")


def structured_log_table(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The log_lines table with typed columns in place of its text."""
    rows = log_lines(spark, tables_dir).select(*PLACE, "line")
    return load_log_table(rows, folder or new_work_dir(spark, "log-table")).drop("day")
