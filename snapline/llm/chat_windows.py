"""Format conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens decide which consecutive turns share a window,
so long conversations need no pass from turn to turn. Every window starts with
the conversation's system turn and repeats a limited stretch of the turns before
it as context. The loss mask covers the assistant texts that are new in the
window; repeated ones are masked out, so each is learnt from once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapline.llm.token_counts import token_count

BEGIN, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Strings that tokenizers or other chat templates treat as control marks. They
# never appear unbroken in a formatted text except as this template's own marks.
CONTROL = (BEGIN, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escaped(text: Column) -> Column:
    """Double every backslash, and put one after the first character of each control string."""
    marks = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL)
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), marks, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _formatted(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), turn["role"], F.lit(SEPARATOR), turn["text"], F.lit(END))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _formatted), "")


def format_windows(conversations: DataFrame, tokenizer_path: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """Windows of at most ``budget`` tokens, about ``history`` of them repeated context.

    Returns ``conv_id``, ``window`` (ascending, with gaps), ``text``,
    ``n_repeated`` (turns at the start of the window that are repeated),
    ``loss`` (start and length, in code points, of the texts to learn from) and
    ``over_budget``: a turn too long for any window is kept whole in one of its own.

    Turns are ordered by ``turn``, then role and text. A null role or text
    counts as empty, repeated rows are turns of their own, a null ``conv_id`` is
    a conversation. Other columns are not read; an empty table gives no windows.
    """
    turn = F.struct(escaped(F.coalesce("role", F.lit(""))).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text"))
    turns = conversations.select("conv_id", "turn", turn.alias("t"))
    turns = turns.withColumn("n", token_count(_formatted(F.col("t")), tokenizer_path))

    ordered = Window.partitionBy("conv_id").orderBy("turn", "t")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("no", F.row_number().over(ordered)).withColumn("start", F.sum("n").over(so_far) - F.col("n"))
    first = F.first(F.struct("t", "n")).over(so_far)
    turns = turns.withColumn("system", F.when(first["t"]["role"] == "system", first))
    # New turns have this much room. Those that start in the same half of it fit
    # together; one that is longer than a half ends its stretch and stands alone.
    room = F.greatest(F.lit(budget - history) - F.coalesce(F.col("system.n"), F.lit(0)), F.lit(2))
    half = F.floor(room / 2)
    turns = turns.withColumn("window", (2 * F.floor(F.col("start") / half) + (F.col("n") > half).cast("int")).cast("long"))
    # Every turn has at least one token, so the range ends just before this one.
    recent = Window.partitionBy("conv_id").orderBy("start").rangeBetween(-history, -1)
    before = F.collect_list(F.struct("no", "t")).over(recent)
    turns = turns.withColumn("before", F.when(F.coalesce(F.lag("window").over(ordered) != F.col("window"), F.lit(True)), before))

    windows = turns.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("no", "t"))).alias("new"),
        F.min_by("before", "no").alias("before"),
        F.min("no").alias("first"),
        F.first("system").alias("system"),
        F.sum("n").alias("n"),
        F.first(room).alias("room"),
    )
    is_system = F.col("system").isNotNull()
    context = F.transform(F.filter("before", lambda b: ~(is_system & (b["no"] == 1))), lambda b: b["t"])
    context = F.when(is_system & (F.col("first") > 1), F.concat(F.array("system.t"), context)).otherwise(context)
    windows = windows.withColumn("context", context).withColumn("head", _joined(F.col("context")))
    new = F.transform("new", lambda b: b["t"])
    # Walk over the new turns with the position reached and the spans found.
    begin = F.struct(F.char_length("head").cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def step(state: Column, t: Column) -> Column:
        text_at = state["at"] + len(BEGIN) + F.char_length(t["role"]) + len(SEPARATOR)
        length = F.char_length(t["text"]).cast("long")
        span = F.array(F.struct(text_at.alias("start"), length.alias("length")))
        spans = F.when(t["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((text_at + length + len(END)).alias("at"), spans.alias("spans"))

    return windows.select(
        "conv_id",
        "window",
        F.concat("head", _joined(new)).alias("text"),
        F.size("context").alias("n_repeated"),
        F.aggregate(new, begin, step, lambda s: s["spans"]).alias("loss"),
        (F.col("n") > F.col("room")).alias("over_budget"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows say: the basis for checking written training data.

    Returns ``conv_id``, ``turns`` (role and text of every turn once, in order),
    ``loss_text`` (everything under the loss mask) and ``formatted_chars``.
    """
    parts = F.split("text", re.escape(BEGIN))  # the first part is what precedes the first mark: nothing
    new = F.slice(parts, F.col("n_repeated") + 2, F.greatest(F.size(parts) - F.col("n_repeated") - 1, F.lit(0)))

    def parsed(part: Column) -> Column:
        halves = F.split(part, re.escape(SEPARATOR))
        body = halves[1]
        return F.struct(unescaped(halves[0]).alias("role"), unescaped(F.substring(body, F.lit(1), F.char_length(body) - len(END))).alias("text"))

    learnt = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = windows.select("conv_id", "window", F.transform(new, parsed).alias("turns"), F.array_join(learnt, "").alias("learnt"), F.char_length("text").alias("chars"))
    in_order = F.array_sort(F.collect_list(F.struct("window", "turns", "learnt")))
    return read.groupBy("conv_id").agg(in_order.alias("w"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id",
        F.flatten(F.transform("w", lambda w: w["turns"])).alias("turns"),
        F.array_join(F.transform("w", lambda w: w["learnt"]), "").alias("loss_text"),
        "formatted_chars",
    )


def window_digests(windows: DataFrame) -> DataFrame:
    """``read_windows`` as counts and SHA-256 digests, one short row per conversation."""
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_windows(windows).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
