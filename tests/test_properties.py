"""Properties that tie the jobs together."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnscope.operators import history as hist
from churnscope.plans import model_table
from churnscope.sources.tables import load_tables
from tests.compare import assert_same_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_result_survives_repartitioning(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    base = model_table.prepare(t["members"], t["payments"], t["user_logs"], t["churn_labels"]).model_table()
    shuffled = {k: v.repartition(7, F.rand(5)) for k, v in t.items()}
    again = model_table.prepare(
        shuffled["members"], shuffled["payments"], shuffled["user_logs"], shuffled["churn_labels"]
    ).model_table()
    # Sums of seconds may differ in the last bit with the order of addition.
    assert_same_rows([tuple(r) for r in base.collect()], [tuple(r) for r in again.collect()], base.columns)


def test_labelled_activity_restricted_to_clean_rows_is_the_model_table(spark, odd_dir):
    prep = model_table.prepare_from(spark, odd_dir)
    clean_keys = prep.clean_snapshot().select("segment", "msno")
    restricted = prep.labelled_activity().join(clean_keys, ["segment", "msno"], "left_semi")
    assert _rows(restricted) == _rows(prep.model_table())


def test_segments_are_disjoint_and_complete(spark, odd_dir):
    prep = model_table.prepare_from(spark, odd_dir)
    clean = prep.clean_members
    assert clean.where(~F.col("segment").isin("city", "member")).count() == 0
    assert clean.where((F.col("segment") == "city") != F.col("city").eqNullSafe(1)).count() == 0


def test_snapshot_splits_into_clean_and_ambiguous_rows(spark, odd_dir):
    from churnscope.operators import quality

    prep = model_table.prepare_from(spark, odd_dir)
    snap = prep.snapshot.select(hist.SNAPSHOT_COLUMNS)
    clean = prep.clean_snapshot().select(hist.SNAPSHOT_COLUMNS)
    amb = quality.ambiguous_snapshot_rows(snap)
    assert _rows(clean.unionByName(amb)) == _rows(snap)
    assert clean.join(amb.select("segment", "msno").distinct(), ["segment", "msno"], "left_semi").count() == 0
