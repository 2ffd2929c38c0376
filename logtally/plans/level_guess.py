"""A likely level for lines the pattern rejects, learned from lines it matches.

A naive Bayes model over lower-cased letter words, with the extracted keys as classes.
A level's word frequencies are smoothed with those of all lines, so any level can be
guessed, however rare, but none wins on words that say nothing about it:

* one pass over the matched lines counts words per level; the model is made from that
  small table: per word and level a weight, and per level a start value and a cost for
  every word of a line;
* words that no matched line has are ignored, and so are levels that share no word with
  a line, unless none does: then the most frequent level is the guess;
* distinct rejected texts are scored once and joined back to their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally import DEFAULT_INDEX, DEFAULT_PATTERN
from logtally.operators.extract import extract_key, rejected_lines
from logtally.plans.log_lines import log_lines
from logtally.session import new_work_dir

TOKEN_SPLIT = r"[^\p{L}]+"
"""Tokens are runs of letters; digits, ids and punctuation carry no level."""

LINE = ""
"""Stands for the line itself among its words, to count lines along with words."""

BACKGROUND = 0.005
"""Words of all lines' mixture that every level counts as having seen, as a share of all words."""

EVIDENCE = 0.4
"""Weight of the words against the level's frequency: words of a line depend on each other."""


def tokens(line: Column) -> Column:
    return F.filter(F.split(F.lower(line), TOKEN_SPLIT), lambda t: t != F.lit(""))


def train_level_model(matched: DataFrame, folder: str | None = None) -> DataFrame:
    """The model ``token, levels`` learned from rows with ``line`` and ``level``.

    ``levels`` has, for each level seen with the token, its name, the token's weight and
    the level's start value and cost per word. The word counts are stored in ``folder``.
    """
    spark = matched.sparkSession
    folder = folder or new_work_dir(spark, "level-words")
    words = F.array_append(tokens(F.col("line")), F.lit(LINE))
    matched.select("level", F.explode(words).alias("token")).groupBy("token", "level").agg(
        F.count(F.lit(1)).alias("n")).write.parquet(folder)
    counts = spark.read.parquet(folder)

    is_line = F.col("token") == LINE
    per_level = counts.groupBy("level").agg(F.sum(F.when(is_line, F.col("n"))).alias("lines"),
                                            F.coalesce(F.sum(F.when(~is_line, F.col("n"))), F.lit(0)).alias("words"))
    total = per_level.agg(F.sum("lines").alias("lines"), F.sum("words").alias("words")).first()
    background = F.lit(BACKGROUND * (total.words or 1))
    levels = per_level.select("level", F.log(F.col("lines") / F.lit(float(total.lines or 1))).alias("start"),
                              (EVIDENCE * F.log(F.col("words") + background)).alias("cost"))
    overall = counts.groupBy("token").agg((F.sum("n") / F.lit(float(total.words or 1))).alias("share"))
    weight = F.when(is_line, F.lit(0.0)).otherwise(EVIDENCE * F.log1p(F.col("n") / (background * F.col("share"))))
    return counts.join(overall, "token").join(levels, "level").groupBy("token").agg(
        F.collect_list(F.struct("level", weight.alias("weight"), "start", "cost")).alias("levels"))


def guess_levels(model: DataFrame, texts: DataFrame) -> DataFrame:
    """``line, guessed_level, score`` for every distinct ``line`` of ``texts``.

    Without any trained level, both are null.
    """
    distinct = texts.select("line").distinct()
    known = distinct.select("line", F.explode(tokens(F.col("line"))).alias("token")).join(
        model.where(F.col("token") != LINE), "token").groupBy("line").agg(
        F.count(F.lit(1)).alias("known"), F.flatten(F.collect_list("levels")).alias("levels"))
    scored = known.select("line", "known", F.inline("levels")).groupBy("line", "level").agg(
        (F.first("start") + F.sum("weight") - F.first("known") * F.first("cost")).alias("score"))
    best = scored.groupBy("line").agg(F.max(F.struct("score", "level")).alias("best"))
    usual = model.where(F.col("token") == LINE).select(F.inline("levels")).agg(
        F.max(F.struct(F.col("start").alias("score"), F.col("level"))).alias("usual"))
    picked = F.coalesce(F.col("best"), usual.scalar())
    return distinct.join(best, "line", "left").select(
        "line", picked["level"].alias("guessed_level"), picked["score"].alias("score"))


def unmatched_line_level_guess(spark: SparkSession, tables_dir: str,
                               pattern: str = DEFAULT_PATTERN, index: int = DEFAULT_INDEX) -> DataFrame:
    """Every rejected row of log_lines with the level a model trained on the
    matched rows finds most likely: host, file_path, line_no, line, guessed_level, score."""
    rows = log_lines(spark, tables_dir).select("host", "file_path", "line_no", "line")
    model = train_level_model(extract_key(rows.select("line"), pattern, index))
    rejects = rejected_lines(rows, pattern, index)
    return rejects.join(guess_levels(model, rejects), "line").select(
        "host", "file_path", "line_no", "line", "guessed_level", "score")
