"""Plain text files: one row per line, and the reverse.

Spark's text source splits at LF, CRLF and CR, keeps blank lines, decodes UTF-8
and splits large files across tasks. It yields ``line STRING``, the column the
counting jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``line`` per line of the text file or folder at ``path``.

    A missing path fails at once with a clear error instead of idling.
    """
    try:
        return spark.read.text(path).withColumnRenamed("value", "line")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input path does not exist: {path}") from None
        raise


def write_lines(df: DataFrame, path: str, line_col: str = "line", mode: str = "errorifexists") -> None:
    """Writes one UTF-8, LF-terminated text line per row; a null line becomes blank."""
    df.select(F.coalesce(F.col(line_col), F.lit("")).alias("value")) \
        .write.mode(mode).text(path)
