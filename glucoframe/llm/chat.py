"""Chat formatting: conversations become training windows of a bounded number of tokens.

Turns are laid on a token axis by their running sum, and the axis is cut at multiples of the room
a window has. Turns that lie within one piece form a window; a turn that straddles a cut gets its
own. Turns are never cut, so only a single turn longer than the room can exceed the budget. Every
window repeats the conversation's opening system turn and a limited history before its new turns.
Repeated turns carry no loss: each assistant text is a target exactly once.

Everything runs as window functions and grouped aggregates; no row holds more than one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucoframe.llm.common import n_words, read

END = "<|end|>\n"
# Strings that tokenizers commonly treat as control tokens: <|name|>, <s>, </s>, [INST], [/INST].
CONTROL_ANGLE = r"<(?=\||/?[A-Za-z_]+>)"
CONTROL_BRACKET = r"\[(?=/?[A-Z]+\])"
# Tokens that the marks around a turn take.
MARK_TOKENS = 3


def escape(text: Column) -> Column:
    """Make control strings in a text inert. :func:`unescape` restores the text exactly."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.regexp_replace(out, CONTROL_ANGLE, "&lt;")
    return F.regexp_replace(out, CONTROL_BRACKET, "&lbrack;")


def unescape(text: Column) -> Column:
    out = F.replace(text, F.lit("&lbrack;"), F.lit("["))
    out = F.replace(out, F.lit("&lt;"), F.lit("<"))
    out = F.replace(out, F.lit("&bar;"), F.lit("|"))
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def format_conversations(conversations: DataFrame, budget: int = 1024, history_tokens: int = 256,
                         history_turns: int = 2) -> DataFrame:
    """Format conversations as windows of at most ``budget`` tokens.

    Input columns: conv_id, turn, role, text. Output, one row per window: conv_id, window_no (from
    1), n_context (leading turns repeated from earlier windows), n_tokens, formatted, and
    loss_spans (start from 0 and length, in characters of ``formatted``).

    Turns are ordered by turn (NULL first), then role and text; repeated rows are turns of their
    own. A NULL role or text counts as empty. Rows of a NULL conv_id form one conversation. Tokens
    are counted as words plus the marks of a turn.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("tokens", n_words(F.col("text")) + MARK_TOKENS)
    conv = Window.partitionBy("conv_id")
    turns = turns.withColumn("pos", F.row_number().over(conv.orderBy("turn", "role", "text")))
    order = conv.orderBy("pos")
    before = order.rowsBetween(Window.unboundedPreceding, -1)

    # The opening system turn stands outside the token axis: every window has it.
    turns = turns.withColumn("opens", (F.col("pos") == 1) & (F.col("role") == "system"))
    turns = turns.withColumn("system", F.first(F.when(F.col("opens"), F.struct("text", "tokens"))).over(order))
    turns = turns.withColumn("start", F.coalesce(
        F.sum(F.when(F.col("opens"), 0).otherwise(F.col("tokens"))).over(before), F.lit(0)))
    room = F.greatest(F.lit(budget - history_tokens) - F.coalesce("system.tokens", F.lit(0)), F.lit(1))
    piece = F.floor(F.col("start") / room)
    straddles = F.floor((F.col("start") + F.col("tokens") - 1) / room) > piece
    turns = turns.withColumn("span", F.when(~F.col("opens"), 2 * piece + straddles.cast("long")))
    turns = turns.withColumn("span", F.coalesce("span", F.min("span").over(conv), F.lit(0)))
    turns = turns.withColumn("first", F.coalesce(F.col("span") != F.lag("span").over(order), F.lit(True)))
    turns = turns.withColumn("window_no", F.sum(F.col("first").cast("int")).over(order).cast("int"))

    def seen_in(window: Column, kind: int, role: Column, text: Column, tokens: Column) -> Column:
        return F.struct(window.alias("window_no"), F.lit(kind).alias("kind"), F.col("pos").alias("pos"),
                        role.alias("role"), text.alias("text"), tokens.alias("tokens"))

    own = seen_in(F.col("window_no"), 2, F.col("role"), F.col("text"), F.col("tokens"))
    again = F.when(F.col("first") & (F.col("window_no") > 1) & F.col("system").isNotNull(),
                   seen_in(F.col("window_no"), 0, F.lit("system"), F.col("system.text"), F.col("system.tokens")))
    later = [f"later_{k}" for k in range(1, history_turns + 1)]
    turns = turns.withColumns({name: F.lead(F.struct("window_no", "first", "start"), k).over(order)
                               for k, name in enumerate(later, 1)})
    history = [F.when(x["first"] & (x["window_no"] > F.col("window_no")) & ~F.col("opens")
                      & (x["start"] - F.col("start") <= history_tokens),
                      seen_in(x["window_no"], 1, F.col("role"), F.col("text"), F.col("tokens")))
               for x in map(F.col, later)]
    shown = turns.select("conv_id", F.explode(F.array_compact(F.array(own, again, *history))).alias("t"))

    windows = shown.groupBy("conv_id", F.col("t.window_no").alias("window_no")).agg(
        F.sort_array(F.collect_list(F.struct("t.kind", "t.pos", "t.role", "t.text"))).alias("turns"),
        F.sum("t.tokens").alias("n_tokens"),
        F.sum((F.col("t.kind") < 2).cast("int")).cast("int").alias("n_context"))
    windows = windows.withColumn("parts", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<|"), F.replace(escape(t["role"]), F.lit("|"), F.lit("&bar;")), F.lit("|>\n")).alias("head"),
        escape(t["text"]).alias("body"),
        ((t["kind"] == 2) & (t["role"] == "assistant")).alias("target"))))
    spans = F.expr(f"""
        aggregate(parts,
          named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,length:int>>)),
          (a, p) -> named_struct(
            'at', a.at + length(p.head) + length(p.body) + {len(END)},
            'spans', if(p.target, concat(a.spans, array(named_struct('start', a.at + length(p.head),
                                                                     'length', length(p.body)))), a.spans)),
          a -> a.spans)""")
    return windows.select(
        "conv_id", "window_no", "n_context", "n_tokens",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        spans.alias("loss_spans"))


def read_back(windows: DataFrame) -> DataFrame:
    """Parse formatted windows: adds ``turns`` (role and text of the new turns) and ``targets``
    (the texts under the loss mask), both unescaped."""
    parts = F.split("formatted", r"<\|end\|>\n")
    parts = F.slice(parts, F.col("n_context") + 1, F.size(parts) - 1 - F.col("n_context"))
    return windows.withColumns({
        "turns": F.transform(parts, lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(3)), "|>\n", 1)).alias("role"),
            unescape(F.substr(p, F.locate("|>\n", p) + 3)).alias("text"))),
        "targets": F.transform("loss_spans", lambda s: unescape(
            F.substr(F.col("formatted"), s["start"] + 1, s["length"])))})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the windows back and return one row per conversation: what was
    said and what is trained on, as digests to compare with the input."""
    back = read_back(format_conversations(conversations)).withColumns({
        "said": F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
        "learned": F.array_join("targets", ""), "n_new": F.size("turns"), "n_chars": F.length("formatted")})
    whole = back.groupBy("conv_id").agg(
        F.sum("n_new").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("window_no", "said", "learned"))).alias("w"),
        F.sum("n_chars").cast("long").alias("formatted_chars"),
        F.count("*").alias("n_windows"))
    learned = F.array_join("w.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("w.said", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars", "n_windows")


def chat_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training windows of all conversations."""
    return format_conversations(read(spark, tables_dir, "conversations", "conv_id", "turn", "role", "text"))
