"""Conversations as training texts with a loss mask, in Spark expressions only.

Adjacent turns of one role form a block:
``<|start|>role<|text|>first text<|turn|>second text<|end|>``. Marks and control strings
of other common templates inside roles and texts get a backslash behind their first
character, so a text can neither open a turn nor pass for one, and ``read_turns`` and
``unescaped`` give back every turn as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, TURN, END = "<|start|>", "<|text|>", "<|turn|>", "<|end|>"

CONTROL = r"\||/?s>|/?INST\]|/?SYS>|<SYS>"
"""What follows the ``<`` or ``[`` of a control string."""


def escaped(text: Column | str) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescaped(text: Column | str) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row for each conversation: ``(conv_id, formatted, loss_spans)``.

    Turns are ordered by turn number, then role and text; rows that repeat one are turns
    of their own. A null role or text counts as empty. ``loss_spans`` holds the start and
    end (exclusive), in code points of ``formatted``, of every text of a trained role, in
    order. Rows with a null conversation id form one conversation. An empty table gives none.
    Conversations of many thousand turns take little more than time in proportion.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    collected = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.collect_list(turn).alias("turns"))
    sorted_turns = collected.select("conv_id", F.transform(F.sort_array("turns"), lambda t: F.struct(
        escaped(t["role"]).alias("role"), escaped(t["text"]).alias("text"))).alias("turns"))

    turns_of = F.col("turns")
    firsts = F.filter(F.sequence(F.lit(1), F.size(turns_of)), lambda i: (i == 1) | (
        F.element_at(turns_of, i)["role"] != F.element_at(turns_of, F.greatest(i - 1, F.lit(1)))["role"]))
    blocks = sorted_turns.withColumn("firsts", firsts).withColumn("blocks", F.transform("firsts", lambda first, k: F.struct(
        F.element_at(turns_of, first)["role"].alias("role"),
        F.slice(turns_of, first, F.coalesce(F.get("firsts", k + 1), F.size(turns_of) + 1) - first)["text"].alias("texts"))))

    formatted = F.array_join(F.transform("blocks", lambda b: F.concat(
        F.lit(START), b["role"], F.lit(TEXT), F.array_join(b["texts"], TURN), F.lit(END))), "")
    pieces = F.flatten(F.transform("blocks", lambda b: F.transform(b["texts"], lambda t, i: F.struct(
        F.when(i == 0, F.length(b["role"]) + len(START + TEXT)).otherwise(len(TURN)).alias("lead"),
        F.length(t).alias("length"),
        F.when(i == F.size(b["texts"]) - 1, len(END)).otherwise(0).alias("tail"),
        b["role"].isin(*trained_roles).alias("trained")))))
    dealt = blocks.select("conv_id", formatted.alias("formatted"), pieces.alias("pieces")).select(
        "conv_id", "formatted", F.transform(_groups(F.col("pieces")), _spans_within).alias("groups"))
    starts = dealt.withColumn("starts", F.aggregate("groups", F.array(F.lit(0)), lambda done, g: F.array_append(
        done, F.element_at(done, -1) + g["at"])))
    return starts.select("conv_id", "formatted", F.flatten(F.transform("groups", lambda g, i: F.transform(
        g["spans"], lambda s: F.struct((F.get("starts", i) + s["start"]).alias("start"),
                                       (F.get("starts", i) + s["end"]).alias("end"))))).alias("loss_spans"))


def _groups(items: Column) -> Column:
    """An array cut into groups of about the square root of its length.

    Steps that go through an array or a text from its start again for each item then do so within a group only.
    """
    size = F.greatest(F.lit(64), F.ceil(F.sqrt(F.size(items))).cast("int"))
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / size).cast("int"), F.lit(1)),
                       lambda i: F.slice(items, i * size + 1, size))


def _spans_within(pieces: Column) -> Column:
    """The trained texts of a group of pieces, counted from its start, and its length as ``at``."""
    no_spans = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), no_spans.alias("spans")), lambda done, p: F.struct(
        (done["at"] + p["lead"] + p["length"] + p["tail"]).alias("at"),
        F.when(p["trained"], F.array_append(done["spans"], F.struct(
            (done["at"] + p["lead"]).alias("start"), (done["at"] + p["lead"] + p["length"]).alias("end"))))
        .otherwise(done["spans"]).alias("spans")))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation, as ``array<struct<role, text>>``."""
    blocks = F.filter(_split(F.col(formatted) if isinstance(formatted, str) else formatted, END), lambda b: b != "")
    parts = F.transform(blocks, lambda b: _split(F.substring(b, len(START) + 1, 2147483647), TEXT))
    return F.flatten(F.transform(parts, lambda p: F.transform(_split(p[1], TURN), lambda t: F.struct(
        unescaped(p[0]).alias("role"), unescaped(t).alias("text")))))


def trained_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    formatted, loss_spans = (F.col(c) if isinstance(c, str) else c for c in (formatted, loss_spans))

    def text_of(spans: Column) -> Column:
        first = F.element_at(spans, 1)["start"]
        part = F.struct(F.substr(formatted, first + 1, F.element_at(spans, -1)["end"] - first).alias("text"))
        return F.array_join(F.flatten(F.transform(F.array(part), lambda p: F.transform(spans, lambda s: unescaped(
            F.substr(p["text"], s["start"] - first + 1, s["end"] - s["start"]))))), "")

    return F.when(F.size(loss_spans) == 0, "").otherwise(F.array_join(F.transform(_groups(loss_spans), text_of), ""))
