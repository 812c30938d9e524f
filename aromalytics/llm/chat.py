"""Chat formatting from event logs, with DataFrame functions only.

A chat service logs events, not finished messages: a message is opened, grows by
streamed deltas, is edited, or is regenerated. ``fold_events`` replays the log of
each conversation into its final messages, ``render`` writes them in a training
template together with the character ranges that count for the loss, and
``parse`` reads a rendered conversation back.

Template: ``<|turn|>role<|text|>text<|end|>`` per message. Inside role and text a
backslash is doubled and ``<|`` becomes ``<\\|``, so no text can imitate a mark and
every text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(c: Column) -> Column:
    """Text in which no template mark can occur."""
    return F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(c: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(c, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, position, message_id, role, text) of logged conversations.

    ``events`` holds conv_id, seq, message_id, kind, role and text. By ``seq``, kind
    ``delta`` appends to its message; every other kind (``message``, ``edit``,
    ``regenerate``) starts the message's text anew. Defined cases: an event delivered
    twice counts once, a NULL text adds nothing, the role is the first one given (else
    empty), NULL keys form a key of their own, NULL ``seq`` sorts first and messages
    are ordered by their first event, then by message_id. Other columns are ignored.
    """
    parts = F.sort_array(F.collect_set(F.struct(
        "seq", F.coalesce("kind", F.lit("message")).alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))))
    starts = F.transform(F.col("parts"), lambda p: p["kind"] != "delta")
    last_start = F.greatest(F.size("parts") - F.array_position(F.reverse(starts), True), F.lit(0))
    last_start = F.when(F.array_contains(starts, True), last_start).otherwise(0)
    # one shuffle: both the messages and the conversations they belong to lie within conv_id
    return (events.select("conv_id", "seq", "message_id", "kind", "role", "text").repartition("conv_id")
            .groupBy("conv_id", "message_id").agg(parts.alias("parts"))
            .select("conv_id", F.col("parts")[0]["seq"].alias("position"), "message_id",
                    F.coalesce(F.get(F.filter(F.col("parts.role"), lambda r: r.isNotNull()), F.lit(0)),
                               F.lit("")).alias("role"),
                    F.array_join(F.slice(F.col("parts.text"), last_start.cast("int") + 1, F.size("parts")), "")
                    .alias("text")))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted and loss_spans.

    ``loss_spans`` holds (start, length) in code points of ``formatted`` for every text
    of ``trained_role``: the loss mask of the conversation. Takes the columns of
    ``fold_events``; an empty table gives no rows.
    """
    order = Window.partitionBy("conv_id").orderBy("position", "message_id")
    head = F.concat(F.lit(TURN), F.col("role_out"), F.lit(TEXT))
    pieces = (messages
              .select("conv_id", "position", "message_id", (F.col("role") == trained_role).alias("trained"),
                      escape(F.col("role")).alias("role_out"), escape(F.col("text")).alias("text_out"))
              .select("*", F.concat(head, F.col("text_out"), F.lit(END)).alias("piece"))
              .withColumn("end", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("length", F.length("text_out").cast("long"))
              .withColumn("start", F.col("end") - len(END) - F.col("length")))
    rows = F.sort_array(F.collect_list(F.struct("position", "message_id", "piece", "trained", "start", "length")))
    return (pieces.groupBy("conv_id").agg(rows.alias("rows"))
            .select("conv_id", F.array_join(F.col("rows.piece"), "").alias("formatted"),
                    F.transform(F.filter("rows", lambda r: r["trained"]),
                                lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length")))
                    .alias("loss_spans")))


def parse(formatted: Column) -> Column:
    """The (role, text) messages of a rendered conversation, in order."""
    pieces = F.split(formatted, r"<\|turn\|>")  # nothing stands before the first mark
    turns = F.slice(pieces, F.lit(2), F.size(pieces))

    def message(turn: Column) -> Column:
        halves = F.split(turn, r"<\|text\|>")
        return F.struct(unescape(halves[0]).alias("role"),
                        unescape(F.replace(halves[1], F.lit(END), F.lit(""))).alias("text"))

    return F.transform(turns, message)


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"].cast("int") + 1,
                                                          s["length"].cast("int"))))


def chat_digest(events: DataFrame) -> DataFrame:
    """Per conversation: digests of its messages and trained texts, read back from the rendering."""
    turns_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (render(fold_events(events))
            .select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
                    F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns_text, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
