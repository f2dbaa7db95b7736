"""Streaming jobs reach the batch answer, across restarts, with late files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from churnscope.operators.activity import activity_totals
from churnscope.plans.oracle import ACTIVITY_TOTALS_SQL
from churnscope.sources.tables import load_table
from churnscope.streaming.activity_stream import read_activity_table, start_activity_stream
from churnscope.streaming.payment_state import PAYMENT_STATE_SQL, read_payment_state, start_payment_state_stream
from tests.compare import assert_same_rows, check_against_sql


def _split_into_files(src: str, folder: str, prefix: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files; the last holds the first rows, so it arrives late."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    pieces = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    pieces = pieces[1:] + pieces[:1]
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(piece, path + ".tmp")
    return paths


def _publish(path: str) -> None:
    os.rename(path + ".tmp", path)


def test_activity_stream_equals_batch_after_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="churnscope-stream-")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    files = _split_into_files(os.path.join(small_dir, "user_logs.parquet"), incoming, "user_logs", 4)
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    for f in files[:2]:
        _publish(f)
    start_activity_stream(spark, incoming, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    for f in files[2:]:
        _publish(f)
    # A new query on the same checkpoint continues where the first stopped.
    start_activity_stream(spark, incoming, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    # Running again with nothing new changes nothing.
    start_activity_stream(spark, incoming, table, checkpoint).awaitTermination()
    got = read_activity_table(spark, table)
    want = activity_totals(load_table(spark, small_dir, "user_logs"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)
    check_against_sql(got, small_dir, ACTIVITY_TOTALS_SQL)


def test_payment_state_equals_batch_after_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="churnscope-stream-")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    files = _split_into_files(os.path.join(odd_dir, "payments.parquet"), incoming, "payments", 3)
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    _publish(files[0])
    start_payment_state_stream(spark, incoming, table, checkpoint).awaitTermination()
    for f in files[1:]:
        _publish(f)
    start_payment_state_stream(spark, incoming, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    check_against_sql(read_payment_state(spark, table), odd_dir, PAYMENT_STATE_SQL)


def test_replayed_batch_is_not_counted_twice(spark, small_dir):
    from churnscope.streaming import keyed_table
    from churnscope.streaming.payment_state import STATE_SCHEMA, merge_batch, state_report

    root = os.path.join(tempfile.mkdtemp(prefix="churnscope-stream-"), "table")
    payments = load_table(spark, small_dir, "payments").select("msno", "transaction_date")
    first, second = payments.randomSplit([0.5, 0.5], seed=3)
    keyed_table.apply_batch(spark, root, 0, STATE_SCHEMA, lambda old: merge_batch(old, first))
    keyed_table.apply_batch(spark, root, 1, STATE_SCHEMA, lambda old: merge_batch(old, second))
    once = [tuple(r) for r in state_report(keyed_table.read_latest(spark, root, STATE_SCHEMA)).collect()]
    # The same batch id runs again, as after a stop between writing and committing the offset.
    keyed_table.apply_batch(spark, root, 1, STATE_SCHEMA, lambda old: merge_batch(old, second))
    again = [tuple(r) for r in state_report(keyed_table.read_latest(spark, root, STATE_SCHEMA)).collect()]
    assert sorted(once, key=str) == sorted(again, key=str)
    check_against_sql(state_report(keyed_table.read_latest(spark, root, STATE_SCHEMA)), small_dir, PAYMENT_STATE_SQL)
