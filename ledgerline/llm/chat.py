"""Conversations as training windows of limited size, with DataFrame functions only.

A running sum of turn sizes over a conversation places every turn: windows begin with the
first turn past each multiple of SPAN, so they hold whole turns.  A window opens with the
system turn and with the last turns of the window before, up to HISTORY; those are marked
as repeats and carry no loss, so each assistant turn is learnt once.

A turn is written ``<turn ROLE>TEXT<end>``, a repeated one ``<past ROLE>TEXT<end>``.  In
roles and texts ``\\``, ``<`` and ``>`` become ``\\b``, ``\\l`` and ``\\g``, so nothing in a text can
pass for a mark, and :func:`unescape` restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN, HISTORY = 1024, 256   # tokens of new and of repeated turns; a window exceeds them by less than a turn
STRETCH = 256               # turn numbers whose sizes are summed in one go
END = "<end>"


def escape(text: Column) -> Column:
    for plain, code in (("\\", "\\b"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in ((">", "\\g"), ("<", "\\l"), ("\\", "\\b")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def turn_size(text: Column) -> Column:
    """Tokens of a turn, estimated as a quarter of its UTF-8 bytes and its two marks."""
    return F.ceil(F.octet_length(text) / 4) + 2


def _placed(turns: DataFrame) -> DataFrame:
    """Add ``before``, the size of all earlier turns; long conversations are summed in stretches."""
    order = F.struct("turn", "role", "text", "copy")
    turns = turns.withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    sums = turns.groupBy("conv", "stretch").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("conv").alias("c"), F.col("stretch").alias("s"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("conv", "stretch").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return turns.join(sums, F.col("conv").eqNullSafe(F.col("c")) & F.col("stretch").eqNullSafe(F.col("s"))) \
        .withColumn("before", F.col("base") + F.coalesce(F.sum("size").over(inside), F.lit(0))).drop("c", "s", "base", "stretch")


def format_windows(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row for each window: the conversation's id, ``window``, ``formatted`` and ``loss``.

    ``loss`` lists (start, length) of the characters to learn: the texts of assistant turns that
    are new in the window.  Turns go by their number, ties by role and text; repeated rows are
    turns of their own.  A null text or role is empty, a null number comes first, and rows
    with a null id form one conversation.  Other columns aren't carried.
    """
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.groupBy("conv", "turn", "role", "text").count().select(       # numbers repeated rows
        "*", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy")).withColumn("size", turn_size(F.col("text")))
    placed = _placed(rows).withColumn("window", F.floor(F.col("before") / SPAN))

    by_number = Window.partitionBy("conv").orderBy("window")
    spans = placed.groupBy("conv", "window").agg(F.min("before").alias("start")).withColumn("previous", F.lag("window").over(by_number)) \
        .where("previous is not null").select(F.col("conv").alias("c"), F.col("window").alias("w"), "previous", "start")
    same = F.col("conv").eqNullSafe(F.col("c"))
    opening = (F.col("role") == "system") & (F.col("before") == 0)
    recent = F.col("before") + F.col("size") > F.col("start") - HISTORY
    history = placed.where(~opening).join(spans, same & (F.col("window") == F.col("previous"))).where(recent)
    system = placed.where(opening).join(spans, same)
    repeats = history.union(system).withColumn("window", F.col("w")).select(placed.columns)

    every = placed.withColumn("new", F.lit(True)).union(repeats.withColumn("new", F.lit(False)))
    head = F.concat(F.when(F.col("new"), "<turn ").otherwise("<past "), escape(F.col("role")), F.lit(">"))
    body = escape(F.col("text"))
    pieces = every.groupBy("conv", "window").agg(F.array_sort(F.collect_list(F.struct(
        "before", head.alias("head"), body.alias("body"), (F.col("new") & (F.col("role") == "assistant")).alias("learn")))).alias("pieces"))
    spans_of = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
            F.when(p["learn"], F.array_append(done["loss"], F.struct((done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))))
            .otherwise(done["loss"]).alias("loss")),
        lambda done: done["loss"])
    return pieces.select(F.col("conv").alias(conversation), "window",
                         F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"), spans_of.alias("loss"))


def read_windows(windows: DataFrame, conversation: str) -> DataFrame:
    """Read whole conversations back from :func:`format_windows`.

    Returns the id, ``turns`` (role and text of each turn once, in order), ``learnt`` (all text
    under the loss, joined) and ``formatted_chars``.
    """
    parts = F.filter(F.split("formatted", END), lambda p: p.startswith("<turn "))
    turns = F.transform(parts, lambda p: F.struct(unescape(F.substring_index(F.substr(p, F.lit(7)), ">", 1)).alias("role"),
                                                  unescape(F.substring_index(p, ">", -1)).alias("text")))
    learnt = F.array_join(F.transform("loss", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"]))), "")
    read = windows.select(conversation, F.struct("window", turns.alias("turns"), learnt.alias("learnt"), F.length("formatted").alias("chars")).alias("w"))
    return read.groupBy(conversation).agg(F.array_sort(F.collect_list("w")).alias("all")).select(
        conversation, F.flatten("all.turns").alias("turns"), F.array_join("all.learnt", "").alias("learnt"),
        F.aggregate("all.chars", F.lit(0).cast("long"), lambda a, b: a + b).alias("formatted_chars"))
