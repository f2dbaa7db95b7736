"""Loading with declared schemas, summaries and overwriting sinks."""

from __future__ import annotations

import os
import tempfile

import pytest

from churnscope.plans import model_table
from churnscope.sources import MissingColumnsError, load_table, load_tables, table_summary, write_parquet
from churnscope.sources.schemas import TABLE_SCHEMAS


def test_declared_schemas_are_applied(spark, small_dir):
    tables = load_tables(spark, small_dir)
    for name, df in tables.items():
        assert df.schema == TABLE_SCHEMAS[name] or [f.dataType for f in df.schema] == [
            f.dataType for f in TABLE_SCHEMAS[name]
        ]


def test_missing_column_fails_before_running(spark, scratch_dir):
    path = os.path.join(scratch_dir, "members.parquet")
    spark.createDataFrame([("a", 1)], "msno string, city int").write.parquet(path)
    with pytest.raises(MissingColumnsError, match="bd"):
        load_table(spark, scratch_dir, "members")


def test_csv_source_uses_declared_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "churn_labels.csv")
    with open(path, "w") as f:
        f.write("msno,is_churn\nabc,1\ndef,0\n")
    df = load_table(spark, scratch_dir, "churn_labels", fmt="csv")
    assert dict(df.dtypes) == {"msno": "string", "is_churn": "int"}
    assert sorted(tuple(r) for r in df.collect()) == [("abc", 1), ("def", 0)]


def test_table_summary_counts_rows_and_types(spark, small_dir):
    tables = load_tables(spark, small_dir)
    rows = table_summary(spark, tables).collect()
    assert len(rows) == sum(len(s.fields) for s in TABLE_SCHEMAS.values())
    members = [r for r in rows if r.table_name == "members"]
    assert [r.column_name for r in sorted(members, key=lambda r: r.position)] == [f.name for f in TABLE_SCHEMAS["members"]]
    assert {r.row_count for r in members} == {tables["members"].count()}


def test_model_tables_write_overwrites_per_segment(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="churnscope-out-"), "model_tables")
    first = model_table.model_tables_job(spark, small_dir, out)
    n = first.count()
    again = model_table.model_tables_job(spark, small_dir, out)
    assert again.count() == n
    assert sorted(p for p in os.listdir(out) if not p.startswith((".", "_"))) == ["segment=city", "segment=member"]
    assert again.columns == model_table.MODEL_COLUMNS


def test_write_parquet_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    path = write_parquet(df, os.path.join(scratch_dir, "t"))
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, None)]


def test_operators_build_lazily(spark, small_dir):
    """Once the tables are open, planning the whole preparation runs no Spark job."""
    tables = load_tables(spark, small_dir)
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    prep = model_table.prepare(tables["members"], tables["payments"], tables["user_logs"], tables["churn_labels"])
    prep.model_table()
    prep.labelled_activity()
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_orc_and_json_sources(spark, small_dir, scratch_dir):
    members = load_table(spark, small_dir, "members")
    members.write.orc(os.path.join(scratch_dir, "members.orc"))
    members.write.json(os.path.join(scratch_dir, "members.json"))
    for fmt in ("orc", "json"):
        df = load_table(spark, scratch_dir, "members", fmt=fmt)
        assert df.schema == members.schema or df.dtypes == members.dtypes
        assert df.exceptAll(members).count() == 0 and members.exceptAll(df).count() == 0
