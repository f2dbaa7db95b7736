"""Training texts from chat event logs.

A log holds what happened to each message in order: text that was streamed in,
edits, regenerated answers.  Messages are first folded on their own, so a busy
conversation is spread over many tasks; then each conversation's final
messages are put in order and rendered.  Only built-in DataFrame operations
are used.

Every turn reads ``### Role: text </turn>`` and a line break.  Inside roles and texts
these control strings are escaped with backslashes, which ``parse_turns`` undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", " </turn>\n"
ROLE_COLON = "<\\;"
"""A colon inside a role.  Escaped text never has a single backslash between these two characters."""


def escape(text: Column) -> Column:
    for plain, escaped in (("\\", "\\\\"), ("###", "\\#\\#\\#"), ("</turn>", "<\\/turn>")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for escaped, plain in (("<\\/turn>", "</turn>"), ("\\#", "#"), ("\\\\", "\\")):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def fold_messages(events: DataFrame) -> DataFrame:
    """Final role and text of each message: (``conv_id``, ``message``, ``role``, ``text``).

    ``events`` has ``conv_id``, ``message`` (position in the conversation),
    ``seq``, ``kind``, ``role`` and ``text``.  In order of ``seq``, ``delta``
    appends its text; ``edit`` and ``regenerate`` start the message again with
    theirs.  NULL texts are empty; the last role given counts.  Events with the
    same ``seq`` are taken in order of kind, role and text, and a repeated event
    happens again.
    """
    ordered = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", "text")))

    restart = lambda event, i: F.when(event["kind"].isin("edit", "regenerate"), i + 1)
    start = F.coalesce(F.array_max(F.transform("events", restart)), F.lit(1))
    lasting = F.slice("events", start, F.size("events") - start + 1)
    roles = F.array_compact(F.transform("events", lambda event: event["role"]))
    return events.groupBy("conv_id", "message").agg(ordered.alias("events")).select(
        "conv_id",
        "message",
        F.try_element_at(roles, F.lit(-1)).alias("role"),
        F.array_join(F.transform(lasting, lambda event: F.coalesce(event["text"], F.lit(""))), "").alias("text"),
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """One training text per conversation.

    Returns ``conv_id``, ``n_turns``, ``formatted`` and ``loss``: the places
    (``start`` from 1, ``length`` in characters) of the assistant's texts in
    it, on which a model is trained.  A NULL role is empty.  Events without a
    conversation id make up one conversation without an id.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit(":"), F.lit(ROLE_COLON))
    turns = fold_messages(events).select(
        "conv_id",
        "message",
        F.concat(F.lit(OPEN), role, F.lit(": ")).alias("head"),
        escape(F.col("text")).alias("body"),
        (F.col("role") == "assistant").alias("trained"),
    )
    length = F.length("head") + F.length("body") + len(CLOSE)
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head") + 1)
    loss = F.when(F.col("trained"), F.struct("start", F.length("body").alias("length")))
    rendered = F.array_sort(F.collect_list(F.struct("message", F.concat("head", "body", F.lit(CLOSE)).alias("turn"))))
    return turns.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.array_join(F.transform(rendered, lambda x: x["turn"]), "").alias("formatted"),
        F.array_sort(F.collect_list(loss)).alias("loss"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of ``role`` and ``text``."""
    parts = F.split(formatted, CLOSE)

    def parse(turn: Column) -> Column:
        head = F.substring_index(turn, ": ", 1)
        role = F.replace(F.substr(head, F.lit(len(OPEN) + 1)), F.lit(ROLE_COLON), F.lit(":"))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(turn, F.length(head) + 3)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), parse)


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda x: unescape(F.substr(formatted, x["start"], x["length"]))), "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the texts."""
    read_back = F.transform(parse_turns(F.col("formatted")), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    trained = trained_text(F.col("formatted"), F.col("loss"))
    return format_conversations(events).select(
        "conv_id",
        F.size(parse_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(F.array_join(read_back, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
