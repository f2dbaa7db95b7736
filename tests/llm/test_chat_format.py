"""Chat logs to training texts and back."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from churnscope.llm.chat_format import format_conversations, parse_turns, trained_text

SCHEMA = "conv_id long, message int, seq int, kind string, role string, text string"


def read_back(events):
    got = format_conversations(events)
    rows = got.select("conv_id", parse_turns(F.col("formatted")).alias("turns"), trained_text(got.formatted, got.loss)).collect()
    return {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in rows}


def test_folds_edits_streams_and_regenerations(spark):
    # A made-up chat log, out of order.
    log = [
        (1, 2, 5, "delta", None, " there"),
        (1, 2, 3, "delta", "assistant", "wrong"),
        (1, 2, 4, "regenerate", "assistant", "Hello"),
        (1, 1, 1, "delta", "user", "Hi!"),
        (1, 1, 2, "edit", None, "Hey"),
        (2, 1, 1, "delta", "assistant", None),
        (None, 1, 1, "delta", None, "no id"),
    ]
    assert read_back(spark.createDataFrame(log, SCHEMA)) == {
        1: ([("user", "Hey"), ("assistant", "Hello there")], "Hello there"),
        2: ([("assistant", "")], ""),
        None: ([("", "no id")], ""),
    }


def test_control_strings_survive(spark):
    # Random made-up texts from pieces of the template and its escapes.
    rng = random.Random(8)
    pieces = ["#", "##", "###", "\\", "\\#", "</turn>", "<\\/turn>", "<", "/turn>", "\n", " ", ": ", "\\;", "### Assistant: ", "é", "x"]
    text = lambda: "".join(rng.choice(pieces) for _ in range(rng.randrange(9)))
    chats = {i: [(rng.choice(["user", "assistant", "a: b;\\", "###", "a\\;b", "<\\;:", "<:\\"]), text()) for _ in range(1 + i % 5)] for i in range(400)}
    log = [(i, n, 1, "delta", role, body) for i, turns in chats.items() for n, (role, body) in enumerate(turns)]
    want = {i: (turns, "".join(t for r, t in turns if r == "assistant")) for i, turns in chats.items()}
    assert read_back(spark.createDataFrame(log, SCHEMA)) == want


def test_empty_log(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_events_long_streams_and_other_columns(spark):
    # A made-up log: one answer streamed in 5,000 parts, one event that was logged twice, one very long text.
    log = [(1, 1, i, "delta", "assistant", f"{i} ") for i in range(5000)]
    log += [(2, 1, 1, "delta", "user", "again ")] * 2 + [(3, 1, 1, "delta", "assistant", "long " * 200_000)]
    events = spark.createDataFrame([(*row, 0, "x") for row in log], SCHEMA + ", start int, formatted string")
    whole = "".join(f"{i} " for i in range(5000))
    assert read_back(events.repartition(4)) == {
        1: ([("assistant", whole)], whole),
        2: ([("user", "again again ")], ""),
        3: ([("assistant", "long " * 200_000)], "long " * 200_000),
    }
