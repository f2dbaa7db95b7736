"""Model selection invariants: seeded repeats, grid values reaching models, scores, round trips.

The registered jobs tune the full grids; these tests drive the same code
with small grids so they stay quick.
"""

from __future__ import annotations

import math
import os
import random
import tempfile

import pytest
from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LinearSVC, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from churnscope.operators.linear_svm import cross_validated_f1
from churnscope.plans import modeling
from churnscope.plans.features import MODEL_INPUTS
from churnscope.plans.model_table import model_tables

SMALL_TREE = modeling.Family(
    "decision_tree",
    lambda: DecisionTreeClassifier(seed=modeling.SEED),
    [("max_depth", "maxDepth", [2, 4]), ("max_bins", "maxBins", [16, 32])],
)
SMALL_BOOST = modeling.Family(
    "boosted_trees",
    lambda: GBTClassifier(seed=modeling.SEED),
    [("max_iter", "maxIter", [3]), ("max_depth", "maxDepth", [2, 3])],
)
SMALL_SVM = modeling.Family(
    "linear_svm",
    lambda: LinearSVC(),
    [("reg_param", "regParam", [0.1]), ("max_iter", "maxIter", [5, 10])],
    probabilistic=False,
)


def _vectors(spark, medium_dir):
    data, fills = modeling.training_vectors(spark, medium_dir, "member")
    return data.persist(StorageLevel.MEMORY_AND_DISK), fills


def test_split_is_disjoint_complete_and_near_ratio(spark, medium_dir):
    from churnscope.plans.features import feature_tables

    feats = feature_tables(spark, medium_dir)
    split = modeling.train_test_split(spark, medium_dir)
    assert split.count() == feats.count() == split.select("segment", "msno").distinct().count()
    for r in split.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("split") == "train").cast("double")).alias("share")).collect():
        assert abs(r.share - 0.8) <= 4 * math.sqrt(0.16 / r.n) + 1 / r.n
    # The split depends on the row alone, not on how the table is partitioned.
    again = modeling.with_split(feats.repartition(3, "bd")).select("segment", "msno", "split")
    assert again.exceptAll(split).count() == 0


def test_grid_values_reach_the_model_and_repeat(spark, medium_dir):
    data, _ = _vectors(spark, medium_dir)
    try:
        first = modeling.tune_family(data, SMALL_TREE, parallelism=4)
        second = modeling.tune_family(data, SMALL_TREE, parallelism=4)
    finally:
        data.unpersist()
    assert first.cv_f1 == second.cv_f1
    assert [p["max_depth"] for p in first.grid_points] == [2, 2, 4, 4]
    assert [p["max_bins"] for p in first.grid_points] == [16, 32, 16, 32]
    best = max(range(4), key=lambda i: (first.cv_f1[i], -i))
    assert first.chosen == best
    chosen = first.grid_points[best]
    assert first.model.getMaxDepth() == chosen["max_depth"] and first.model.getMaxBins() == chosen["max_bins"]
    assert all(0.0 <= v <= 1.0 for v in first.cv_f1)


def test_scores_and_importances(spark, medium_dir):
    data, _ = _vectors(spark, medium_dir)
    try:
        boost = modeling.tune_family(data, SMALL_BOOST, parallelism=4)
        svm = modeling.tune_family(data, SMALL_SVM, parallelism=4)
        scored = modeling.score_rows(boost.model, SMALL_BOOST, data, ["msno"]).collect()
        margins = modeling.score_rows(svm.model, SMALL_SVM, data, ["msno"]).collect()
    finally:
        data.unpersist()
    assert all(0.0 <= r.prob_1 <= 1.0 and r.score == r.prob_1 for r in scored)
    assert all(r.prediction == (1 if r.prob_1 > 0.5 else 0) for r in scored)
    assert all(r.prob_1 is None and r.prediction == (1 if r.score > 0 else 0) for r in margins)
    imp = boost.model.featureImportances.toArray()
    assert len(imp) == len(MODEL_INPUTS) and abs(sum(imp) - 1.0) < 1e-9 and min(imp) >= 0


def test_member_segment_inputs_drop_city_only_for_city_segment():
    assert "city" not in modeling.segment_inputs("city")
    assert modeling.segment_inputs("member") == MODEL_INPUTS
    assert len(MODEL_INPUTS) == 31


def test_saved_table_model_scores_like_the_fitted_one(spark, small_dir):
    rows = model_tables(spark, small_dir).where(F.col("segment") == "member").persist()
    try:
        model = modeling.train_on_table(rows, "is_churn", exclude=["msno", "segment"])
        path = modeling.save_model(model, os.path.join(tempfile.mkdtemp(prefix="churnscope-model-"), "m"))
        loaded = modeling.score_saved_model(spark, path, rows, "is_churn", "msno")
        direct = model.transform(rows).select("msno", "is_churn", F.col("prediction").cast("int").alias("predicted_is_churn"))
        assert loaded.exceptAll(direct).count() == 0 and direct.exceptAll(loaded).count() == 0
        assert set(r[0] for r in loaded.select("predicted_is_churn").distinct().collect()) <= {0, 1}
        report = modeling.agreement(loaded, "is_churn").collect()[0]
        assert report.rows == rows.count() and 0 <= report.agreement_percent <= 100
    finally:
        rows.unpersist()


def test_saved_selection_loads_back(spark, medium_dir, scratch_dir):
    data, fills = _vectors(spark, medium_dir)
    try:
        res = modeling.tune_family(data, SMALL_TREE, parallelism=4)
        sel = modeling.SegmentSelection("member", list(fills), fills, {"decision_tree": res})
        modeling._save_result(spark, scratch_dir, sel, res)
        loaded, inputs, loaded_fills = modeling._load_result(spark, scratch_dir, "member", SMALL_TREE)
        assert loaded.cv_f1 == res.cv_f1 and loaded.chosen == res.chosen and loaded_fills == fills
        assert inputs == list(fills)
        a = modeling.score_rows(res.model, SMALL_TREE, data, ["msno"])
        b = modeling.score_rows(loaded.model, SMALL_TREE, data, ["msno"])
        assert a.exceptAll(b).count() == 0
    finally:
        data.unpersist()
    assert modeling._load_result(spark, scratch_dir, "city", SMALL_TREE) is None


def test_random_forest_repeats_across_recomputed_inputs(spark, medium_dir):
    family = modeling.Family(
        "random_forest",
        lambda: RandomForestClassifier(seed=modeling.SEED),
        [("num_trees", "numTrees", [5]), ("max_depth", "maxDepth", [3])],
    )
    scores = []
    for _ in range(2):
        data, _ = modeling.training_vectors(spark, medium_dir, "member")
        scores.append(modeling.tune_family(data, family, parallelism=4).cv_f1)
    assert scores[0] == scores[1]


def _small_selection(monkeypatch):
    """Tune one small tree per segment instead of the full grids."""
    monkeypatch.setattr(modeling, "FAMILIES", {"decision_tree": SMALL_TREE})
    monkeypatch.setattr(modeling, "FAMILY_ORDER", ["decision_tree"])
    monkeypatch.setattr(modeling.select_models, "__defaults__", (modeling.SEGMENTS, ["decision_tree"], 16, None))
    monkeypatch.setattr(modeling.select_segment, "__defaults__", (["decision_tree"], 16))


def test_scoring_reads_stored_features_only(spark, medium_dir, monkeypatch):
    _small_selection(monkeypatch)
    for scored in (modeling.batch_scores(spark, medium_dir), modeling._winner_predictions(spark, medium_dir)):
        files = scored.inputFiles()
        assert files and not [f for f in files if "payments" in f or "user_logs" in f]


def test_unlabelled_members_are_scored_one_by_one(spark, medium_dir, scratch_dir, monkeypatch):
    _small_selection(monkeypatch)
    scores = modeling.unlabelled_member_scores(spark, medium_dir, f"{scratch_dir}/scores")
    rows = {r.msno: r for r in scores.collect()}
    labels = spark.read.parquet(f"{medium_dir}/churn_labels.parquet")
    assert rows and scores.join(labels, "msno").count() == 0
    for r in rows.values():
        higher = [o for o in rows.values() if o.segment == r.segment and o.score > r.score]
        assert r.risk_rank == 1 + len(higher)
    new = modeling.feature_table_of(modeling.unlabelled_model_rows(spark, medium_dir))
    some = modeling.batch_scores(spark, medium_dir, features=new.where("crc32(msno) % 3 = 0")).collect()
    assert some and all(rows[r.msno].score == r.score for r in some)


def _fitted_one_by_one(data, family):
    """Mean F1 per grid point from a separate fit for every point and fold."""
    est = family.make().setFeaturesCol("features").setLabelCol("label")
    evaluator = MulticlassClassificationEvaluator(metricName="f1", labelCol="label")
    folds = [(data.where(F.col("fold") != k), data.where(F.col("fold") == k)) for k in range(modeling.NUM_FOLDS)]
    fits = [[evaluator.evaluate(est.fit(train, pm).transform(valid)) for train, valid in folds] for pm in modeling.param_grid(est, family)]
    return [sum(f1) / len(f1) for f1 in fits]


def _made_up_vectors(spark, rows=2000):
    """Rows made up for the test; their label depends on three inputs of different scale, the fourth is constant."""
    rng = random.Random(5)
    out = []
    for i in range(rows):
        a, b, c = rng.gauss(0, 1), rng.gauss(2000, 5), rng.gauss(0, 1e4)
        label = float(a + (b - 2000) / 5 + c / 2e4 + rng.gauss(0, 0.5) > 0.7)
        out.append((str(i), i % modeling.NUM_FOLDS, label, Vectors.dense(a, b, c, 1.0)))
    return spark.createDataFrame(out, ["msno", "fold", "label", "features"]).coalesce(2)


def test_boosted_fits_share_their_first_trees(spark, monkeypatch):
    data = _made_up_vectors(spark, 500).persist()
    family = modeling.Family("boosted_trees", SMALL_BOOST.make, [("max_iter", "maxIter", [1, 4]), ("max_depth", "maxDepth", [2, 3])])
    fits = []
    fit = GBTClassifier.fit
    try:
        wanted = _fitted_one_by_one(data, family)
        monkeypatch.setattr(GBTClassifier, "fit", lambda self, rows, params=None: fits.append(params) or fit(self, rows, params))
        assert modeling.tune_family(data, family, parallelism=4).cv_f1 == wanted
    finally:
        data.unpersist()
    assert len(set(wanted)) > 2
    # Two depths on five folds, and the chosen point on all rows.
    assert len(fits) == 2 * modeling.NUM_FOLDS + 1


@pytest.mark.parametrize("classifier", [DecisionTreeClassifier, RandomForestClassifier])
def test_one_fit_serves_all_depths(spark, monkeypatch, classifier):
    data = _made_up_vectors(spark, 800).persist()
    family = modeling.Family("trees", lambda: classifier(seed=modeling.SEED), [("max_depth", "maxDepth", [1, 3, 6])])
    fits = []
    fit = classifier.fit
    try:
        wanted = _fitted_one_by_one(data, family)
        deep, flat = (classifier(seed=modeling.SEED, maxDepth=depth).fit(data) for depth in (6, 3))
        assert modeling.upper_levels(deep, 3).toDebugString.split("\n")[1:] == flat.toDebugString.split("\n")[1:]
        probabilities = [[r.probability for r in m.transform(data).collect()] for m in (modeling.upper_levels(deep, 3), flat)]
        assert probabilities[0] == probabilities[1]
        monkeypatch.setattr(classifier, "fit", lambda self, rows, params=None: fits.append(params) or fit(self, rows, params))
        assert modeling.tune_family(data, family, parallelism=4).cv_f1 == wanted
    finally:
        data.unpersist()
    assert len(set(wanted)) > 2
    # One on each of five folds, and the chosen point on all rows.
    assert len(fits) == modeling.NUM_FOLDS + 1


def test_svm_folds_score_like_separate_fits_in_few_jobs(spark):
    data = _made_up_vectors(spark).persist()
    grid = [(0.1, 20), (0.1, 60), (0.01, 60)]
    jobs = spark.sparkContext.statusTracker()
    try:
        data.count()
        spark.sparkContext.setJobGroup("svm-folds", "cross-validation")
        found = cross_validated_f1(data, grid, modeling.NUM_FOLDS)
        assert len(jobs.getJobIdsForGroup("svm-folds")) < 150
        for (reg, most), scores in zip(grid, found):
            family = modeling.Family("linear_svm", LinearSVC, [("reg_param", "regParam", [reg]), ("max_iter", "maxIter", [most])])
            assert sum(scores) / len(scores) == pytest.approx(_fitted_one_by_one(data, family)[0], abs=0.004)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        data.unpersist()
