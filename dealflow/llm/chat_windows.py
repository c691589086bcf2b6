r"""Chat transcripts as training windows under a token budget.

A turn is written as ``<turn>role<says>text</turn>`` and a line break. In texts
and roles, ``<`` becomes ``\l`` and ``\`` becomes ``\b``, so no text can hold one
of these marks, and reading back restores it exactly.

Prefix sums of the turns' token counts choose the windows: each takes as many
new turns as fit, after the system turn and a limited stretch of history that
earlier windows had already. The loss mask covers the assistant turns among the
new ones only, so each is a target once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, SAYS, END = "<turn>", "<says>", "</turn>\n"
ESCAPES = [("\\", "\\b"), ("<", "\\l")]


def escape(text: Column) -> Column:
    for raw, safe in ESCAPES:
        text = F.replace(text, F.lit(raw), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for raw, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(raw))
    return text


def _total(turns: Column, field: str) -> Column:
    return F.aggregate(turns, F.lit(0).cast("long"), lambda total, t: total + t[field])


def guessed_tokens(text: Column) -> Column:
    """About how many tokens a byte-level vocabulary makes of ``text``, rather too many than too few.

    Four characters of plain English make a token. Others take up to one for each
    of their bytes, of which those beyond the first are counted in full.
    """
    return F.ceil(F.length(text) / 4) + F.octet_length(text) - F.length(text)


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512, tokens: str | None = None) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as windows of ``budget`` tokens.

    The column named by ``tokens`` holds the number of tokens of each text; where it
    is null or none is named, ``guessed_tokens`` counts. The marks and role of a
    turn count as a token for every two characters. Of the budget, the turns
    repeated as history may take up to ``history`` tokens. A turn that is larger
    than what is left for new turns gets a window of its own and is not cut.

    Null roles and texts count as empty; turns that repeat a number are all
    written, ordered by role and text. A null conv_id is a conversation.

    Returns per window: conv_id, window (from 0), text, repeated (how many turns
    at its start stood in earlier windows) and loss, an array of (start, length)
    in characters of ``text``, start counting from 1.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(BEGIN), escape(role), F.lit(SAYS))
    piece = F.concat(head, escape(text), F.lit(END))
    counted = F.coalesce(F.col(tokens) if tokens else F.lit(None), guessed_tokens(escape(text)))
    marks = F.ceil((F.octet_length(head) + len(END)) / 2)
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), piece.alias("piece"), F.length(head).alias("head"),
        F.length(piece).cast("long").alias("chars"), (counted + marks).cast("long").alias("tokens"),
    ).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    # ``starts`` holds the first turn of each window; ``load`` the new tokens of the last one.
    first = F.get("turns", F.lit(0))
    system = F.when(first["role"] == "system", first["tokens"]).otherwise(F.lit(0)).cast("long")
    room = F.greatest(F.lit(budget - history) - system, F.lit(1).cast("long"))
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("load"),
                     F.array(F.lit(0).cast("long")).alias("starts"))

    def add(state: Column, t: Column) -> Column:
        full = (state["load"] > 0) & (state["load"] + t["tokens"] > F.col("room"))
        return F.struct((state["at"] + 1).alias("at"),
                        F.when(full, t["tokens"]).otherwise(state["load"] + t["tokens"]).alias("load"),
                        F.when(full, F.concat(state["starts"], F.array(state["at"]))).otherwise(state["starts"]).alias("starts"))

    spans = chats.withColumn("room", room).withColumn(
        "starts", F.aggregate("turns", empty, add, lambda state: state["starts"]))
    windows = spans.select("conv_id", "turns", "starts", F.posexplode("starts").alias("window", "start")).select(
        "conv_id", "turns", "window", "start",
        (F.coalesce(F.get("starts", F.col("window") + 1), F.size("turns").cast("long")) - F.col("start")).alias("n_new"))

    # History: the turns before the window, latest first, while their sum stays within ``history``.
    def back(state: Column, t: Column) -> Column:
        load = state["load"] + t["tokens"]
        return F.struct(load.alias("load"), (state["n"] + (load <= history).cast("int")).alias("n"))

    has_system = ((F.col("start") > 0) & (F.get("turns", F.lit(0))["role"] == "system")).cast("int")
    # A turn has one token at least, so ``history`` turns back is far enough.
    reach = F.least(F.col("start") - has_system, F.lit(history))
    earlier = F.reverse(F.slice("turns", (F.col("start") - reach + 1).cast("int"), reach.cast("int")))
    none = F.struct(F.lit(0).cast("long").alias("load"), F.lit(0).alias("n"))
    windows = windows.withColumn("has_system", has_system).withColumn("n_old", F.aggregate(earlier, none, back, lambda s: s["n"]))
    shown = F.concat(
        F.slice("turns", F.lit(1), F.col("has_system")),
        F.slice("turns", (F.col("start") - F.col("n_old") + 1).cast("int"), (F.col("n_old") + F.col("n_new")).cast("int")))
    windows = windows.select("conv_id", "window", shown.alias("shown"), (F.col("has_system") + F.col("n_old")).alias("repeated"))
    spans = F.transform("shown", lambda t, i: F.struct(
        (_total(F.slice("shown", F.lit(1), i), "chars") + t["head"] + 1).cast("int").alias("start"),
        (t["chars"] - t["head"] - len(END)).cast("int").alias("length"),
        ((t["role"] == "assistant") & (i >= F.col("repeated"))).alias("target")))
    return windows.select(
        "conv_id", "window", F.array_join(F.transform("shown", lambda t: t["piece"]), "").alias("text"), "repeated",
        F.transform(F.filter(spans, lambda s: s["target"]),
                    lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Restore conversations from the output of ``chat_windows``.

    Returns per conversation: conv_id, turns (array of role and text, in order),
    loss_text (all text under the loss masks, in order) and formatted_chars.
    """
    written = F.split("text", END)  # what follows the last mark is empty
    pieces = F.slice(written, F.col("repeated") + 1, F.size(written) - 1 - F.col("repeated"))

    def parse(piece: Column) -> Column:
        head = F.substring_index(piece, SAYS, 1)
        return F.struct(unescape(F.substr(head, F.lit(len(BEGIN) + 1))).alias("role"),
                        unescape(F.substr(piece, F.length(head) + len(SAYS) + 1)).alias("text"))

    masked = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"], s["length"])))
    parts = windows.select("conv_id", F.struct(
        "window", F.transform(pieces, parse).alias("turns"), F.array_join(masked, "").alias("loss_text"),
        F.length("text").cast("long").alias("chars")).alias("w"))
    return parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("ws")).select(
        "conv_id", F.flatten(F.transform("ws", lambda w: w["turns"])).alias("turns"),
        F.array_join(F.transform("ws", lambda w: w["loss_text"]), "").alias("loss_text"),
        _total(F.col("ws"), "chars").alias("formatted_chars"))


def chat_digests(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Format all conversations, read them back and return one row of digests each."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_windows(chat_windows(turns, budget, history)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
