"""Chat conversations as training text, from messages with typed content parts.

A message is a list of parts: text, or an image, audio or document held elsewhere. Each message
becomes ``<|turn|>role<|text|>content<|end|>``. Attachments leave a placeholder such as
``<|image|>`` in the content; the conversation lists them in the same order with their
references and the tokens that each placeholder expands to. Spans of characters say which text
the model is to learn: what the assistant says.

Control strings inside texts and roles get a backslash after their first character (and one
more if they look escaped already), so they cannot end a turn and can be restored exactly.

Everything is DataFrame operations, and one shuffle by conversation serves both the running
positions and the joining of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Tokens for each unit of an attachment: image tiles, seconds of audio, document pages.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}

#: What may end or begin something in this template or in other common ones.
_CONTROL = r"\||/?s>|/?INST\]|/?SYS>>"

_PARTS = "array<struct<type: string, text: string, ref: string, units: long>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def text_parts(text: Column) -> Column:
    """A plain text as the content of a message."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("units"))).cast(_PARTS)


def _kind(part: Column) -> Column:
    """Type of an attachment; an unknown one is a document."""
    kind = F.lower(part["type"])
    return F.when(kind.isin(*UNIT_TOKENS), kind).otherwise("document")


def _is_text(part: Column) -> Column:
    return F.lower(F.coalesce(part["type"], F.lit("text"))) == "text"


def format_chats(messages: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, n_turns, formatted, loss_spans and attachments.

    messages: conv_id, turn, role, and parts (type, text, ref, units). Turns are in order of
    turn, and repeated or tied ones in order of role and content; all are kept. Null texts,
    roles and lists of parts are empty. loss_spans are [start, end) in characters of formatted.
    Messages with a null conv_id form one conversation. Other columns are ignored.
    """
    parts = F.filter(F.coalesce("parts", F.array().cast(_PARTS)), lambda p: p.isNotNull())
    content = F.array_join(
        F.transform(parts, lambda p: F.when(_is_text(p), escape(F.coalesce(p["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), _kind(p), F.lit("|>")))), ""
    )
    rates = F.create_map(*(F.lit(x) for kind in UNIT_TOKENS.items() for x in kind))
    held = F.transform(
        F.filter(parts, lambda p: ~_is_text(p)),
        lambda p: F.struct(_kind(p).alias("type"), p["ref"].alias("ref"), (rates[_kind(p)] * F.coalesce(p["units"], F.lit(1))).alias("tokens")),
    )
    head = F.concat(F.lit("<|turn|>"), escape(F.coalesce("role", F.lit(""))), F.lit("<|text|>"))
    turns = messages.select("conv_id", "turn", (F.lower("role") == "assistant").alias("learn"), head.alias("head"), content.alias("content"), held.alias("held"))
    turns = turns.withColumn("text", F.concat("head", "content", F.lit("<|end|>")))
    before = Window.partitionBy("conv_id").orderBy("turn", "head", "content").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("at", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)))
    start = F.col("at") + F.length("head")
    span = F.when(F.col("learn"), F.struct(start.alias("start"), (start + F.length("content")).alias("end")))
    # Positions are unique in a conversation, so they alone decide the order.
    joined = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "text", span.alias("span"), "held"))).alias("turns"))
    return joined.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.text", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("turns.held").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as (role, text) with their first wording."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    content = lambda t: F.regexp_replace(F.substring_index(t, "<|text|>", -1), r"<\|end\|>$", "")
    return F.transform(turns, lambda t: F.struct(unescape(F.substring_index(t, "<|text|>", 1)).alias("role"), unescape(content(t)).alias("text")))


def read_spans(formatted: Column, spans: Column) -> Column:
    """The texts in these spans of a formatted conversation, with their first wording."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
