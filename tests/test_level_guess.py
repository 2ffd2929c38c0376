from pyspark.sql import functions as F

from logtally import DEFAULT_PATTERN
from logtally.operators.extract import extract_key
from logtally.plans.level_guess import guess_levels, train_level_model, unmatched_line_level_guess
from logtally.plans.log_lines import log_lines


def test_held_out_lines_with_broken_tags(spark, sf01):
    """Matched lines whose tag is made unreadable ('[INFO]' -> '[ INFO]', as some
    hosts write it) keep their level word; the model must beat the majority class."""
    matched = extract_key(log_lines(spark, sf01).select("line"), DEFAULT_PATTERN, 1) \
        .withColumn("fold", F.abs(F.xxhash64("line")) % 5)
    train, test = matched.where("fold != 0"), matched.where("fold = 0")
    model = train_level_model(train.select("line", "level"))
    broken = test.withColumn("probe", F.regexp_replace("line", r"\[([^\]\s]+)\s*\]", "[ $1]"))
    guesses = guess_levels(model, broken.select(F.col("probe").alias("line")))
    scored = broken.join(guesses, broken.probe == guesses.line)
    accuracy = scored.agg(F.avg((F.col("level") == F.col("guessed_level")).cast("double"))).first()[0]
    majority = test.groupBy("level").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority + 0.1


def test_every_rejected_row_gets_a_guess(spark, odd):
    from logtally.plans.log_lines import rejected_lines
    guesses = unmatched_line_level_guess(spark, odd)
    assert guesses.count() == rejected_lines(spark, odd).count()
    assert guesses.where(F.col("guessed_level").isNull()).count() == 0


def test_rare_levels_win_on_their_own_words_only(spark):
    rows = [("INFO", "request served in time")] * 300 + [("WARN", "slow request")] * 50 + [("FATAL", "disk gone, giving up")]
    model = train_level_model(spark.createDataFrame(rows, "level string, line string"))
    lines = ["disk gone", "request served", "words never seen before", "", "slow request"]
    got = {r.line: r.guessed_level for r in guess_levels(model, spark.createDataFrame(
        [(line,) for line in lines], "line string")).collect()}
    assert got == dict(zip(lines, ["FATAL", "INFO", "INFO", "INFO", "WARN"]))


def test_no_trained_level(spark):
    model = train_level_model(spark.createDataFrame([], "level string, line string"))
    got = guess_levels(model, spark.createDataFrame([("a line",)], "line string")).collect()
    assert [tuple(r) for r in got] == [("a line", None, None)]
