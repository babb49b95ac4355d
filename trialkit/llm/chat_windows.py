"""Chat training windows with a token budget, made of whole turns.

Running totals of turn tokens place every turn.  A conversation is cut into
strides of half the room that the system turn leaves; the turns that start in a
stride make one window, but a turn longer than a stride has a window of its own.
So a window fits the budget unless one turn alone does not.  Every window repeats
the system turn and, as far as there is room, the turns just before it; what is
repeated is masked from the loss.

``<turn>role<turn:text>text</turn>`` marks a turn.  Inside roles and texts a
backslash is added after the ``<`` of anything that reads ``<turn`` or ``</turn``,
whatever backslashes it already has, so reading a window back gives the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialkit.llm.storage import stored

TOKEN_BUDGET = 2048
HISTORY_TOKENS = 256
TURN_OVERHEAD = 4
# Turn numbers that are summed up together before totals run over a conversation.
BLOCK_TURNS = 256

CONTROL = r"<(\\*)(?=/?turn)"
ESCAPED_CONTROL = r"<\\(\\*)(?=/?turn)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"<$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_CONTROL, "<$1")


def estimated_tokens(text: Column) -> Column:
    """Words, numbers and single signs, a rough count of tokens."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]"))


def format_windows(turns: DataFrame, budget: int = TOKEN_BUDGET, history: int = HISTORY_TOKENS, count_tokens=estimated_tokens) -> DataFrame:
    """Windows of all conversations: conv_id, window, formatted, n_repeated, loss_spans, tokens.

    ``turns`` has conv_id, turn, role and text.  ``loss_spans`` (start, length in code
    points of ``formatted``) cover the assistant's texts, each in one window only;
    the first ``n_repeated`` turns of a window stand in earlier ones.  Null roles and
    texts are empty, a null turn number comes first, a null conv_id is a conversation;
    turns with one number are ordered by role and text, and repeated rows are turns of
    their own.  Other columns are ignored; an empty table gives no windows.
    """
    empty = F.lit("")
    rows = turns.select(
        F.struct("conv_id").alias("conv"),
        F.struct(F.col("turn").isNotNull(), "turn").alias("turn"),
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))).alias("block"),
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
    ).withColumn("tokens", (count_tokens(F.col("text")) + TURN_OVERHEAD).cast("long"))

    conversation = Window.partitionBy("conv")
    earlier = conversation.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv", "block").agg(F.sum("tokens").alias("sum"), F.min(F.struct("turn", "role", "tokens")).alias("first"))
    blocks = blocks.select(
        "conv",
        "block",
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"),
        F.sum("sum").over(conversation).alias("total"),
        F.min("first").over(conversation).alias("first"),
    ).withColumn("system", F.when(F.col("first.role") == "system", F.col("first.tokens")).otherwise(0))
    in_block = Window.partitionBy("conv", "block").orderBy("turn", "role", "tokens", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(blocks, ["conv", "block"]).withColumn(
        "start", F.col("before") + F.sum("tokens").over(in_block) - F.col("tokens") - F.col("system")
    )
    # The system turn starts below zero, the turn after it at zero.
    room = F.greatest(F.lit(budget) - F.col("system"), F.lit(2))
    placed = placed.withColumn("room", room).withColumn("stride", F.floor(F.col("room") / 2))
    own = 2 * F.floor(F.col("start") / F.col("stride")) + (F.col("tokens") > F.col("stride")).cast("int")
    reach = F.least(F.lit(history), F.col("stride"))
    last = F.when(F.col("start") < 0, F.greatest(F.col("total") - F.col("system") - 1, F.lit(0))).otherwise(F.col("start") + reach)
    placed = placed.withColumn("own", F.when(F.col("start") < 0, 0).otherwise(own)).withColumn(
        "last", 2 * F.floor(last / F.col("stride")) + 1
    )
    spread = placed.withColumn("window", F.explode(F.sequence("own", "last")))
    alone = (F.col("start") < 0) & (F.col("total") == F.col("system"))
    new = (F.col("window") == F.col("own")) & ((F.col("start") >= 0) | alone)
    windows = spread.groupBy("conv", "window").agg(
        F.sort_array(F.collect_list(F.struct("start", "tokens", new.alias("new"), "role", "text"))).alias("turns"),
        F.min(F.when(new, F.col("start"))).alias("from"),
        F.sum(F.when(new, F.col("tokens"))).alias("own_tokens"),
        F.first("room").alias("room"),
    )
    free = F.least(F.lit(history), F.col("room") - F.col("own_tokens"))
    fits = windows.where(F.col("from").isNotNull()).withColumn("free", free).withColumn(
        "turns", F.filter("turns", lambda t: t["new"] | (t["start"] < 0) | (F.col("from") - t["start"] <= F.col("free")))
    )
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit("<turn>"), escape(t["role"]), F.lit("<turn:text>")).alias("head"),
            escape(t["text"]).alias("body"),
            (t["new"] & (t["role"] == "assistant")).alias("learn"),
        ),
    )
    fits = fits.withColumn("parts", parts)
    spans = F.expr("""
        aggregate(parts, struct(0 AS at, CAST(array() AS array<struct<start: int, length: int>>) AS spans),
            (done, part) -> struct(
                done.at + length(part.head) + length(part.body) + 7 AS at,
                CASE WHEN part.learn THEN
                    concat(done.spans, array(struct(done.at + length(part.head) AS start, length(part.body) AS length)))
                ELSE done.spans END AS spans),
            done -> done.spans)""")
    # The system turn is new in the conversation's first window only.
    repeated = F.size(F.filter("turns", lambda t: ~t["new"] & ~((t["start"] < 0) & (F.col("from") == 0))))
    return fits.select(
        F.col("conv.conv_id").alias("conv_id"),
        "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit("</turn>"))), "").alias("formatted"),
        repeated.alias("n_repeated"),
        spans.alias("loss_spans"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("tokens"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold: turns, their digest, the text under the loss mask, and length."""
    turns = F.split("formatted", "</turn>")
    fresh = F.slice(turns, F.col("n_repeated") + 1, F.size(turns) - 1 - F.col("n_repeated"))
    texts = F.transform(
        fresh,
        lambda t: F.concat(
            unescape(F.substring_index(F.substr(t, F.lit(7)), "<turn:text>", 1)),
            F.lit("\n"),
            unescape(F.substring_index(t, "<turn:text>", -1)),
            F.lit("\n"),
        ),
    )
    masked = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"])))
    read = windows.select(
        "conv_id",
        F.struct(
            "window", F.size(fresh).alias("n"), F.array_join(texts, "").alias("turns"), F.array_join(masked, "").alias("loss"), F.length("formatted").alias("chars")
        ).alias("part"),
    )
    parts = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))

    def total(field):
        return F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p[field])

    loss = F.array_join(F.transform("parts", lambda p: p["loss"]), "")
    return parts.select(
        "conv_id",
        total("n").alias("n_turns"),
        F.sha2(F.array_join(F.transform("parts", lambda p: p["turns"]), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        total("chars").alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and check what the windows say."""
    return read_back(stored(format_windows(turns)))
