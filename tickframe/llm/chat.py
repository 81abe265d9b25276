"""Chat formatting in budgeted windows.

A long conversation becomes several training windows of whole turns. Prefix
sums of turn tokens choose the spans; each window repeats the system turn and
a little history, and only turns that are new in a window bear loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put a backslash into every `<|`, and one more where backslashes stand between, so no marker is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 256, learn: str = "assistant",
                 conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 tokens: Column | None = None) -> DataFrame:
    """Format conversations into windows of at most `budget` tokens.

    One row per window: conversation id, `window` (ascending), text, n_context
    (turns at its start that are repeated), and `loss`, the (start, length) in
    code points of the texts to learn, which are those of role `learn` that
    are new in the window. A turn is never cut: one that is too long has a window
    of its own. `tokens` gives the tokens of each text. By default every byte
    counts as one, the most that a byte-level tokenizer can make of a text, as
    it always does for the markers around it.

    A first turn of role `system` opens every window. Null roles and texts are
    empty, a null turn number sorts first, equal numbers by role and text;
    repeated rows are turns of their own, and rows with a null conversation id
    form one conversation. An empty table gives no rows.

    All steps share one shuffle by conversation, and none gathers more than a window.
    """
    conv = W.partitionBy("conv")
    text, role = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(role_col), F.lit(""))
    head = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), head.alias("head"), escape(text).alias("body"),
                        (F.octet_length(escape(text)) if tokens is None else tokens).cast("long").alias("tokens"))
    rows = rows.withColumn("piece", F.concat("head", "body", F.lit(END)))
    in_order = conv.orderBy(F.col("turn").asc_nulls_first(), "role", "body")
    upto = in_order.rowsBetween(W.unboundedPreceding, 0)
    rows = rows.withColumn("at", F.row_number().over(in_order)).withColumn("system", (F.col("at") == 1) & (F.col("role") == "system"))
    rows = rows.withColumn("tokens", F.col("tokens") + F.octet_length("head") + len(END))
    rows = rows.withColumn("size", F.when(F.col("system"), 0).otherwise(F.col("tokens")))
    rows = (
        rows.withColumn("end", F.sum("size").over(upto))
        .withColumn("from", F.col("end") - F.col("size"))
        .withColumn("char", F.sum(F.length("piece")).over(upto) - F.length("piece"))
        .withColumn("opening", F.first(F.when(F.col("system"), F.col("piece")), ignorenulls=True).over(upto))
        .withColumn("opening_size", F.coalesce(F.max(F.when(F.col("system"), F.col("tokens"))).over(upto), F.lit(0)))
        .withColumn("reach", F.when(F.col("system"), F.coalesce(F.lead("size").over(in_order), F.lit(0))).otherwise(F.col("end"))))
    room = F.greatest(budget - history - F.col("opening_size"), F.lit(4))
    # A cell takes the turns that begin in it; its last turn stands alone if it would pass the room.
    cell = F.floor(F.col("from") / F.floor(room * 3 / 4))
    alone = F.col("reach") - cell * F.floor(room * 3 / 4) > room
    rows = rows.withColumn("window", 2 * cell + alone.cast("long"))
    recent = conv.orderBy("from").rangeBetween(-history, -1)
    rows = rows.withColumn("past", F.collect_list(F.when(~F.col("system"), F.struct("at", "piece"))).over(recent))
    grouped = rows.groupBy("conv", "window").agg(
        F.sort_array(F.collect_list(F.struct("at", "char", "role", "head", "body", "piece"))).alias("new"),
        F.min_by("past", "at").alias("past"), F.first("opening").alias("opening"))
    pieces = lambda turns: F.array_join(F.transform(turns, lambda t: t["piece"]), "")
    own_opening = F.col("new")[0]["at"] == 1
    opening = F.when(own_opening, "").otherwise(F.coalesce("opening", F.lit("")))
    grouped = grouped.withColumn("context", F.concat(opening, pieces(F.sort_array("past")))).withColumn(
        "n_context", F.size("past") + (opening != "").cast("int"))
    first = F.length("context") - F.col("new")[0]["char"]
    loss = F.transform(F.filter("new", lambda t: t["role"] == learn), lambda t: F.struct(
        (first + t["char"] + F.length(t["head"])).cast("int").alias("start"), F.length(t["body"]).alias("length")))
    return grouped.select(F.col("conv").alias(conv_col), "window", F.concat("context", pieces(F.col("new"))).alias("text"), "n_context", loss.alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read windows back: add `turns`, the new (role, text) of each, and `learned`, the texts under the loss mask."""
    parts = F.split("text", r"<\|im_end\|>\n")
    fresh = F.slice(parts, F.col("n_context") + 1, F.size(parts) - 1 - F.col("n_context"))
    head = lambda p: F.substring_index(p, "\n", 1)
    turns = F.transform(fresh, lambda p: F.struct(
        F.url_decode(F.substr(head(p), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(p, F.length(head(p)) + 2)).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["length"])))
    return windows.withColumn("turns", turns).withColumn("learned", learned)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the learned text, as read back from its windows."""
    read = read_windows(windows).select(
        "conv_id", "window", F.size("turns").alias("n"), F.length("text").alias("chars"), F.array_join("learned", "").alias("learned"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"))
    whole = lambda c: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("window", c))), lambda w: w[c]), "")
    joined = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), whole("said").alias("said"), whole("learned").alias("learned"), F.sum("chars").alias("formatted_chars"))
    return joined.select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
