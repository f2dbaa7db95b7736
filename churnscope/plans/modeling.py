"""Churn classifiers per segment: split, tune, compare, explain and score.

Each segment ('city' and 'member') gets its own models.  Rows are split
80/20 by a hash of seed, segment and subscriber, so the split never depends
on partitioning or cluster size; cross-validation folds are drawn the same
way from training rows under another salt.  Four families are tuned by
five-fold cross-validation on weighted F1 (an explicit fold column, fits
running concurrently), refitted on all training rows, and
compared on the held-out rows.  Missing inputs are filled with training
means (0 for a column with no values), computed in one aggregate.

Tuning is expensive, so a session keeps the fitted selection of each data
folder and segment in memory; every report below reuses it.
"""

from __future__ import annotations

import hashlib
import json
import math
import threading
from dataclasses import dataclass, field

from pyspark import SparkContext, StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from churnscope.functions.codes import CITY_SEGMENT, SEGMENTS
from churnscope.functions.numeric import percentage
from churnscope.operators import metrics
from churnscope.operators.linear_svm import cross_validated_f1
from churnscope.operators.ordering import rank_from_highest
from churnscope.plans.features import MODEL_INPUTS, feature_table_of, stored_features
from churnscope.plans.model_table import unlabelled_model_rows
from churnscope.sources.sinks import checkpointed, is_written, output_path, write_and_read, write_parquet

SEED = 42
TRAIN_RATIO = 0.8
NUM_FOLDS = 5
LABEL = "is_churn"
FAMILY_ORDER = ["decision_tree", "random_forest", "boosted_trees", "linear_svm"]


# ---------------------------------------------------------------- splitting


def hash_unit(salt: str, *cols: str | Column, seed: int = SEED) -> Column:
    """A uniform value in [0, 1) from the MD5 of seed, salt and the given columns.

    It depends only on those values, so every run, partitioning and cluster
    size gives the same number for the same row.
    """
    parts = [F.lit(f"{seed}:{salt}")] + [F.col(c) if isinstance(c, str) else c for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    top32 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return top32.cast("double") / F.lit(float(2**32))


def split_label(ratio: float = TRAIN_RATIO, seed: int = SEED) -> Column:
    """``'train'`` with probability ``ratio``, else ``'test'``, per (segment, msno)."""
    return F.when(hash_unit("split", "segment", "msno", seed=seed) < F.lit(ratio), F.lit("train")).otherwise(
        F.lit("test")
    )


def fold_index(num_folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """Cross-validation fold in ``[0, num_folds)`` per (segment, msno), independent of the split."""
    return F.floor(hash_unit("fold", "segment", "msno", seed=seed) * F.lit(num_folds)).cast("int")


def with_split(features: DataFrame, ratio: float = TRAIN_RATIO, seed: int = SEED) -> DataFrame:
    return features.withColumn("split", split_label(ratio, seed))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's split, 'train' or 'test', by the seeded hash rule."""
    return with_split(stored_features(spark, data_dir)).select("segment", "msno", "split")


def _split_sql() -> str:
    from churnscope.plans.oracle import with_model

    # The top 32 bits of the digest fall below 0.8 * 2**32 exactly when their hex is below 'cccccccd'.
    rule = "substr(md5('42:split:' || segment || ':' || msno), 1, 8) < 'cccccccd'"
    return with_model(f"SELECT segment, msno, CASE WHEN {rule} THEN 'train' ELSE 'test' END AS split FROM model")


TRAIN_TEST_SPLIT_SQL = _split_sql()


# ---------------------------------------------------------------- families


@dataclass(frozen=True)
class Family:
    name: str
    make: object  # () -> estimator
    grid: list[tuple[str, str, list]]  # (report name, MLlib param name, values), first varies slowest
    probabilistic: bool = True


FAMILIES: dict[str, Family] = {
    "decision_tree": Family(
        "decision_tree",
        lambda: DecisionTreeClassifier(seed=SEED),
        [("max_depth", "maxDepth", [2, 5, 10, 20]), ("max_bins", "maxBins", [20, 40, 80])],
    ),
    "random_forest": Family(
        "random_forest",
        lambda: RandomForestClassifier(seed=SEED),
        [("num_trees", "numTrees", [10, 20]), ("max_depth", "maxDepth", [2, 5, 10])],
    ),
    "boosted_trees": Family(
        "boosted_trees",
        lambda: GBTClassifier(seed=SEED),
        [("max_iter", "maxIter", [10, 20]), ("max_depth", "maxDepth", [2, 5, 10])],
    ),
    "linear_svm": Family(
        "linear_svm",
        lambda: LinearSVC(),
        [("reg_param", "regParam", [0.1, 0.01]), ("max_iter", "maxIter", [100, 200])],
        probabilistic=False,
    ),
}


def param_grid(estimator, family: Family):
    """Grid bound to the estimator instance, in order with the first parameter varying slowest."""
    builder = ParamGridBuilder()
    for _, mllib_name, values in family.grid:
        builder = builder.addGrid(estimator.getParam(mllib_name), values)
    return builder.build()


# ---------------------------------------------------------------- preparation


def segment_inputs(segment: str) -> list[str]:
    """Model inputs of a segment; the city segment leaves out its constant city."""
    return [c for c in MODEL_INPUTS if not (segment == CITY_SEGMENT and c == "city")]


def training_stats(train: DataFrame, inputs: list[str]) -> tuple[dict[str, float], int]:
    """Fill values and the row count of the training rows, from one aggregate."""
    row = train.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.avg(F.col(c).cast("double")).alias(c) for c in inputs]
    ).collect()[0]
    fills = {c: (0.0 if row[c] is None or math.isnan(row[c]) else float(row[c])) for c in inputs}
    return fills, int(row["__rows"])


# Training rows per partition of the cached training vectors.
ROWS_PER_PARTITION = 200_000


def in_stable_order(df: DataFrame, rows: int, key: str = "msno", *then: str) -> DataFrame:
    """Hash-partition on the key into a size-derived number of partitions and sort each by the key, ``then`` other columns.

    Shuffled rows arrive in whatever order map tasks finish; seeded
    estimators that sample rows per partition (random forests) only repeat
    exactly on a fixed layout, so training data gets one.
    """
    parts = max(1, math.ceil(rows / ROWS_PER_PARTITION))
    return df.repartition(parts, key).sortWithinPartitions(key, *then)


def filled_inputs(df: DataFrame, fills: dict[str, float]) -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(v)).alias(c) for c, v in fills.items()]


def assemble(df: DataFrame, fills: dict[str, float], keep: list[str]) -> DataFrame:
    """Fill missing inputs and assemble them into ``features``; the label becomes double ``label``."""
    filled = df.select(*keep, F.col(LABEL).cast("double").alias("label"), *filled_inputs(df, fills))
    return VectorAssembler(inputCols=list(fills), outputCol="features").transform(filled).select(
        *keep, "label", "features"
    )


@dataclass
class FamilyResult:
    family: Family
    grid_points: list[dict]  # report name -> value, per grid point
    cv_f1: list[float]
    chosen: int
    model: object  # refitted on all training rows


@dataclass
class SegmentSelection:
    segment: str
    inputs: list[str]
    fills: dict[str, float]
    results: dict[str, FamilyResult] = field(default_factory=dict)


_CACHE: dict[tuple, SegmentSelection] = {}
_LOCK = threading.Lock()


def _labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(stored_features(spark, data_dir)).where(F.col(LABEL).isNotNull())


def _prepare_segment(spark: SparkSession, data_dir: str, segment: str, features: DataFrame | None = None):
    features = features if features is not None else _labelled_features(spark, data_dir)
    rows = features.where(F.col("segment") == F.lit(segment))
    inputs = segment_inputs(segment)
    train = rows.where(F.col("split") == "train").withColumn("fold", fold_index())
    fills, count = training_stats(train, inputs)
    return rows, inputs, fills, in_stable_order(train, count)


def select_segment(
    spark: SparkSession, data_dir: str, segment: str, families: list[str] = FAMILY_ORDER, parallelism: int = 16
) -> SegmentSelection:
    """Tuned families of one segment (cached per session, folder and segment)."""
    return select_models(spark, data_dir, [segment], families, parallelism)[segment]


def select_models(
    spark: SparkSession,
    data_dir: str,
    segments=SEGMENTS,
    families: list[str] = FAMILY_ORDER,
    parallelism: int = 16,
    store: str | None = None,
) -> dict[str, SegmentSelection]:
    """Tune the requested families for the requested segments.

    The support vector machines of a segment are fitted side by side, in one
    pass over its training vectors per step.  The tree fits run
    concurrently from a thread pool of ``parallelism``, so small ones overlap
    instead of queueing; one boosted fit serves all its numbers of iterations,
    and one fit of a tree or forest all its depths.
    The chosen point of each family is then refitted on all training rows.

    Results are kept in memory for the session and saved under ``store``
    (by default a folder in the shared output folder named after a
    fingerprint of the features and settings), so later jobs and later sessions over
    unchanged inputs load the chosen models instead of tuning again.
    """
    with _LOCK:
        root = store or selection_store(spark, data_dir)
        out: dict[str, SegmentSelection] = {}
        work = []
        # The labelled feature table is built once and shared by every segment's
        # statistics and training vectors, instead of re-running the preparation.
        shared: list[DataFrame] = []

        def features() -> DataFrame:
            if not shared:
                shared.append(_labelled_features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK))
            return shared[0]

        for seg in segments:
            key = (spark.sparkContext.applicationId, root, seg)
            sel = _CACHE.get(key)
            missing = [f for f in families if sel is None or f not in sel.results]
            for name in list(missing):
                loaded = _load_result(spark, root, seg, FAMILIES[name])
                if loaded is not None:
                    res, inputs, fills = loaded
                    if sel is None:
                        sel = SegmentSelection(seg, inputs, fills)
                    sel.results[name] = res
                    missing.remove(name)
            if sel is not None and not missing:
                out[seg] = sel
                continue
            _, inputs, fills, train = _prepare_segment(spark, data_dir, seg, features())
            if sel is None:
                sel = SegmentSelection(seg, inputs, fills)
            # In the shared folder every executor can fit on them; cached rows would bind all fits to the executor that has them.
            data = checkpointed(assemble(train, sel.fills, ["msno", "fold"]))
            out[seg] = sel
            work += [(sel, data, FAMILIES[name]) for name in missing]
        try:
            if work:
                _tune_all(work, parallelism)
                for sel, _, family in work:
                    _save_result(spark, root, sel, sel.results[family.name])
        finally:
            for d in shared:
                d.unpersist()
        for seg, sel in out.items():
            _CACHE[(spark.sparkContext.applicationId, root, seg)] = sel
        return out


# Version of the training-data preparation; saved selections of another version are not reused.
SELECTION_LAYOUT = "v2"

MODEL_CLASSES = {
    "decision_tree": DecisionTreeClassificationModel,
    "random_forest": RandomForestClassificationModel,
    "boosted_trees": GBTClassificationModel,
    "linear_svm": LinearSVCModel,
}


def selection_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Changes with any row of the labelled features and with the grids, seed and layout of the selection."""
    features = _labelled_features(spark, data_dir)
    row = F.xxhash64(*features.columns).cast("decimal(20,0)")
    rows, total = features.agg(F.count(F.lit(1)), F.sum(row)).first()
    grids = [(f.name, f.grid) for f in FAMILIES.values()]
    return hashlib.md5(repr((SELECTION_LAYOUT, SEED, features.columns, grids, rows, str(total))).encode()).hexdigest()


def selection_store(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, f"model_selection/{selection_fingerprint(spark, data_dir)}")


def _save_result(spark: SparkSession, root: str, sel: SegmentSelection, res: FamilyResult) -> None:
    base = f"{root}/{sel.segment}/{res.family.name}"
    res.model.write().overwrite().save(f"{base}/model")
    meta = {
        "points": res.grid_points,
        "cv_f1": res.cv_f1,
        "chosen": res.chosen,
        "inputs": sel.inputs,
        "fills": sel.fills,
    }
    # Written last: its commit marker makes the saved result visible.
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{base}/meta")


def _load_result(spark: SparkSession, root: str, segment: str, family: Family):
    base = f"{root}/{segment}/{family.name}"
    if not is_written(spark, f"{base}/meta"):
        return None
    meta = json.loads(spark.read.text(f"{base}/meta").first()[0])
    model = MODEL_CLASSES[family.name].load(f"{base}/model")
    res = FamilyResult(family, meta["points"], meta["cv_f1"], meta["chosen"], model)
    return res, meta["inputs"], meta["fills"]


def training_vectors(spark: SparkSession, data_dir: str, segment: str) -> tuple[DataFrame, dict[str, float]]:
    """A segment's training rows as (msno, fold, label, features), and the fill values used."""
    _, _, fills, train = _prepare_segment(spark, data_dir, segment)
    return assemble(train, fills, ["msno", "fold"]), fills


def tune_family(data: DataFrame, family: Family, parallelism: int = 16) -> FamilyResult:
    """Cross-validate one family's grid on prepared training vectors and refit the chosen point."""
    sel = SegmentSelection("", [], {})
    _tune_all([(sel, data, family)], parallelism)
    return sel.results[family.name]


def first_trees(model: GBTClassificationModel, count: int) -> GBTClassificationModel:
    """The boosted trees as they were after ``count`` iterations."""
    context = SparkContext.getOrCreate()
    trees, weights = model._java_obj.trees()[:count], model.treeWeights[:count]
    tree_class = context._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    java_model = context._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        model.uid,
        GBTClassificationModel._new_java_array(trees, tree_class),
        GBTClassificationModel._new_java_array(weights, context._gateway.jvm.double),
        model.numFeatures,
        model.numClasses,
    )
    return model._copyValues(GBTClassificationModel(java_model))


def _upper_nodes(node, depth: int, tree_classes):
    """The node with at most ``depth`` levels of splits, and its prediction if none is left.

    As in a fitted tree, a split goes when both its sides predict the same.
    """
    levels = node.subtreeDepth()
    if levels <= depth:
        return node, None if levels else node.prediction()
    if depth:
        left, left_says = _upper_nodes(node.leftChild(), depth - 1, tree_classes)
        right, right_says = _upper_nodes(node.rightChild(), depth - 1, tree_classes)
        if left_says is None or left_says != right_says:
            own = node.prediction(), node.impurity(), node.gain()
            return tree_classes.InternalNode(*own, left, right, node.split(), node.impurityStats()), None
    says = node.prediction()
    return tree_classes.LeafNode(says, node.impurity(), node.impurityStats()), says


def upper_levels(model, depth: int):
    """The decision tree or random forest as it was when its trees had ``depth`` levels of splits."""
    context = SparkContext.getOrCreate()
    ml = context._jvm.org.apache.spark.ml
    tree_class, size = ml.classification.DecisionTreeClassificationModel, (model.numFeatures, model.numClasses)

    def cut(tree):
        return tree_class(tree.uid(), _upper_nodes(tree.rootNode(), depth, ml.tree)[0], *size)

    if isinstance(model, DecisionTreeClassificationModel):
        return model._copyValues(DecisionTreeClassificationModel(cut(model._java_obj)))
    trees = model._new_java_array([cut(tree) for tree in model._java_obj.trees()], tree_class)
    return model._copyValues(RandomForestClassificationModel(ml.classification.RandomForestClassificationModel(model.uid, trees, *size)))


def _growing_param(est):
    """The parameter that only says how long a fit goes on, and the function that takes a model back to a smaller value.

    Boosting adds one tree after the other; single trees and forests add one
    level after the other.
    """
    if isinstance(est, GBTClassifier):
        return est.maxIter, first_trees
    if isinstance(est, (DecisionTreeClassifier, RandomForestClassifier)):
        return est.maxDepth, upper_levels
    return None, None


def _points_fitted_together(est, grid: list[dict]) -> list[list[int]]:
    """Places of the grid points that one fit serves, as they only differ in how long it goes on."""
    growing, _ = _growing_param(est)
    groups: dict[object, list[int]] = {}
    for i, pm in enumerate(grid):
        key = tuple((prm.name, v) for prm, v in pm.items() if prm != growing) if growing in pm else i
        groups.setdefault(key, []).append(i)
    return list(groups.values())


def _tune_all(work, parallelism: int) -> None:
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.util import inheritable_thread_target

    evaluator = MulticlassClassificationEvaluator(metricName="f1", labelCol="label")
    plans = []
    for sel, data, family in work:
        est = family.make().setFeaturesCol("features").setLabelCol("label")
        plans.append((sel, data, family, est, param_grid(est, family)))

    def fold_fit(data, est, points, k):
        """F1 on fold ``k`` of each of the points, which only differ in how long the fit goes on."""
        train = data.where(F.col("fold") != k)
        valid = data.where(F.col("fold") == k)
        if len(points) == 1:
            return [evaluator.evaluate(est.fit(train, points[0]).transform(valid))]
        growing, back_to = _growing_param(est)
        longest = est.fit(train, max(points, key=lambda pm: pm[growing]))
        return [evaluator.evaluate(back_to(longest, pm[growing]).transform(valid)) for pm in points]

    def svm_scores(data, est, grid):
        points = [(pm.get(est.regParam, est.getRegParam()), pm.get(est.maxIter, est.getMaxIter())) for pm in grid]
        return cross_validated_f1(data, points, NUM_FOLDS, est.getTol())

    def in_thread(data, fn):
        # Worker threads carry the session's job tags and local properties.
        return inheritable_thread_target(data.sparkSession)(fn)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = {}
        # The many short jobs of these fits would wait behind the tasks of the others.
        svms = {p: plan for p, plan in enumerate(plans) if isinstance(plan[3], LinearSVC)}
        futures = {p: pool.submit(in_thread(data, svm_scores), data, est, grid) for p, (_, data, _, est, grid) in svms.items()}
        for p, future in futures.items():
            scores |= {(p, i, k): f1 for i, of_folds in enumerate(future.result()) for k, f1 in enumerate(of_folds)}
        futures = {}
        # The families and points that take longest come last in their lists; they start first.
        for p, (_, data, _, est, grid) in reversed(list(enumerate(plans))):
            if p not in svms:
                for alike in reversed(_points_fitted_together(est, grid)):
                    for k in range(NUM_FOLDS):
                        futures[(p, tuple(alike), k)] = pool.submit(in_thread(data, fold_fit), data, est, [grid[i] for i in alike], k)
        for (p, alike, k), future in futures.items():
            scores |= {(p, i, k): f1 for i, f1 in zip(alike, future.result())}
        refits = {}
        for p, (_, data, _, est, grid) in enumerate(plans):
            avg = [sum(scores[(p, i, k)] for k in range(NUM_FOLDS)) / NUM_FOLDS for i in range(len(grid))]
            best = max(range(len(avg)), key=lambda i: (avg[i], -i))
            refits[p] = (avg, best, pool.submit(in_thread(data, est.fit), data, grid[best]))
        for p, (sel, _, family, _, grid) in enumerate(plans):
            avg, best, fut = refits[p]
            points = []
            for pm in grid:
                by_name = {prm.name: v for prm, v in pm.items()}
                points.append({report: by_name[mllib] for report, mllib, _ in family.grid})
            sel.results[family.name] = FamilyResult(family, points, avg, best, fut.result())


# ---------------------------------------------------------------- reports


def tuning_report(spark: SparkSession, data_dir: str, family_name: str) -> DataFrame:
    """One row per segment and grid point with its mean cross-validated F1 and the chosen point."""
    family = FAMILIES[family_name]
    fields = [StructField("segment", StringType())]
    for report, _, values in family.grid:
        fields.append(StructField(report, DoubleType() if isinstance(values[0], float) else IntegerType()))
    fields += [StructField("cv_f1", DoubleType()), StructField("is_chosen", BooleanType())]
    rows = []
    selections = select_models(spark, data_dir, SEGMENTS, [family_name])
    for seg in SEGMENTS:
        res = selections[seg].results[family_name]
        for i, point in enumerate(res.grid_points):
            rows.append((seg, *[point[r] for r, _, _ in family.grid], res.cv_f1[i], i == res.chosen))
    return spark.createDataFrame(rows, StructType(fields))


def tune_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated F1 of every decision-tree grid point per segment, and the chosen point."""
    return tuning_report(spark, data_dir, "decision_tree")


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated F1 of every random-forest grid point per segment, and the chosen point."""
    return tuning_report(spark, data_dir, "random_forest")


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated F1 of every boosted-trees grid point per segment, and the chosen point."""
    return tuning_report(spark, data_dir, "boosted_trees")


def tune_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated F1 of every linear-SVM grid point per segment, and the chosen point."""
    return tuning_report(spark, data_dir, "linear_svm")


def score_rows(model, family: Family, vectors: DataFrame, keep: list[str]) -> DataFrame:
    """Prediction, churn probability (NULL for the SVM) and score (probability or margin)."""
    out = model.transform(vectors)
    if family.probabilistic:
        prob = vector_to_array("probability").getItem(1)
        score = prob
    else:
        prob = F.lit(None).cast("double")
        score = vector_to_array("rawPrediction").getItem(1)
    return out.select(*keep, F.col("prediction").cast("int").alias("prediction"), prob.alias("prob_1"), score.alias("score"))


def _test_vectors(spark: SparkSession, data_dir: str, sel: SegmentSelection) -> DataFrame:
    """Every held-out row of the segment; rows without a label are scored but never counted in metrics."""
    rows = with_split(stored_features(spark, data_dir)).where(
        (F.col("segment") == F.lit(sel.segment)) & (F.col("split") == "test")
    )
    return assemble(rows, sel.fills, ["segment", "msno"])


def _params_text(res: FamilyResult) -> str:
    point = res.grid_points[res.chosen]
    return ", ".join(f"{k}={v}" for k, v in point.items())


def leaderboard(spark: SparkSession, data_dir: str, select_on: str = "test") -> DataFrame:
    """Held-out accuracy, weighted precision, recall, F1 and AUC per segment and family, with the winner.

    The winner has the highest held-out F1 (``select_on="test"``), or the
    highest cross-validated F1 of its chosen grid point (``"cv"``), which
    leaves the held-out rows untouched by the choice; the first family in
    order wins ties.
    """
    if select_on not in ("test", "cv"):
        raise ValueError("select_on must be 'test' or 'cv'")
    rows = []
    selections = select_models(spark, data_dir)
    for seg in SEGMENTS:
        sel = selections[seg]
        test = _test_vectors(spark, data_dir, sel).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scored = None
            for name in FAMILY_ORDER:
                res = sel.results[name]
                s = score_rows(res.model, res.family, test, ["segment", "msno", "label"]).withColumn(
                    "model", F.lit(name)
                )
                scored = s if scored is None else scored.unionByName(s)
            scored = scored.withColumn(LABEL, F.col("label").cast("int")).persist(StorageLevel.MEMORY_AND_DISK)
            cls = {
                r["model"]: r
                for r in metrics.classification_metrics(scored, LABEL, "prediction", ["segment", "model"]).collect()
            }
            aucs = {
                r["model"]: r["auc"]
                for r in metrics.roc_auc_by_group(scored, LABEL, "score", ["segment", "model"]).collect()
            }
            for name in FAMILY_ORDER:
                c = cls.get(name)
                rows.append(
                    [
                        seg,
                        name,
                        c["accuracy"] if c else None,
                        c["precision"] if c else None,
                        c["recall"] if c else None,
                        c["f1"] if c else None,
                        aucs.get(name),
                        False,
                        _params_text(sel.results[name]),
                    ]
                )
            scored.unpersist()
        finally:
            test.unpersist()
        seg_rows = [r for r in rows if r[0] == seg]
        if select_on == "cv":
            cv = [sel.results[n].cv_f1[sel.results[n].chosen] for n in FAMILY_ORDER]
            best = max(range(len(cv)), key=lambda i: (cv[i], -i))
        else:
            best = max(range(len(seg_rows)), key=lambda i: ((seg_rows[i][5] or 0.0), -i))
        seg_rows[best][7] = True
    schema = StructType(
        [
            StructField("segment", StringType()),
            StructField("model", StringType()),
            StructField("accuracy", DoubleType()),
            StructField("precision", DoubleType()),
            StructField("recall", DoubleType()),
            StructField("f1", DoubleType()),
            StructField("auc", DoubleType()),
            StructField("is_best", BooleanType()),
            StructField("params", StringType()),
        ]
    )
    return spark.createDataFrame([tuple(r) for r in rows], schema)


_WINNERS: dict[tuple, dict[str, str]] = {}


def winners(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Segment -> winning family name (highest held-out F1, first family on ties)."""
    key = (spark.sparkContext.applicationId, selection_store(spark, data_dir))
    if key not in _WINNERS:
        board = leaderboard(spark, data_dir).where("is_best").select("segment", "model").collect()
        _WINNERS[key] = {r["segment"]: r["model"] for r in board}
    return _WINNERS[key]


def segment_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of the four tuned families per segment, with the winner marked."""
    return leaderboard(spark, data_dir)


def winner_test_predictions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Held-out rows of each segment scored by its winner, next to the true label.

    The validation report of these rows (accuracy to 3 places and exact AUC
    per segment) is written alongside, to ``<root>/winner_validation_metrics``.
    """
    path = out or output_path(spark, "winner_validation_metrics", data_dir)
    write_parquet(winner_validation_metrics(spark, data_dir), path)
    return _winner_predictions(spark, data_dir)


def _winner_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for seg, name in winners(spark, data_dir).items():
        sel = select_segment(spark, data_dir, seg)
        res = sel.results[name]
        test = _test_vectors(spark, data_dir, sel)
        s = score_rows(res.model, res.family, test, ["segment", "msno", F.col("label").cast("int").alias(LABEL)])
        out = s if out is None else out.unionByName(s)
    return out.select("segment", "msno", LABEL, "prediction", "prob_1", "score")


def winner_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: the winner, test rows, accuracy to 3 places (half up) and exact AUC.

    Accuracy and AUC are taken over the test rows that carry a label, as in
    the leaderboard; ``rows`` counts every test row.
    """
    preds = _winner_predictions(spark, data_dir)
    names = winners(spark, data_dir)
    model_names = spark.createDataFrame(list(names.items()), "segment string, model string")
    acc = preds.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(F.avg((F.col("prediction") == F.col(LABEL)).cast("double")), 3).alias("accuracy"),
    )
    auc = metrics.roc_auc_by_group(preds, LABEL, "score", "segment").select("segment", "auc")
    out = model_names.join(acc, "segment").join(auc, "segment", "left")
    return out.select("segment", "model", "rows", "accuracy", "auc")


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each input in each segment's boosted-tree model, ranked, with the 95% cover."""
    rows = []
    selections = select_models(spark, data_dir, SEGMENTS, ["boosted_trees"])
    for seg in SEGMENTS:
        sel = selections[seg]
        model = sel.results["boosted_trees"].model
        imp = model.featureImportances.toArray()
        rows += [(seg, name, float(v)) for name, v in zip(sel.inputs, imp)]
    df = spark.createDataFrame(rows, "segment string, feature string, importance double")
    w = Window.partitionBy("segment").orderBy(F.desc("importance"), F.asc("feature"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "segment",
        "feature",
        "importance",
        F.row_number().over(w).cast("int").alias("position"),
        F.sum("importance").over(running).alias("cumulative"),
    ).withColumn("within_95", F.col("cumulative") <= F.lit(0.95))


def batch_scores(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), features: DataFrame | None = None
) -> DataFrame:
    """Every feature row (labelled or not) scored by its segment's winning model.

    ``features`` takes rows of the same columns from elsewhere; missing inputs
    get the values learned in training, so a score depends on its row alone.
    """
    feats = features if features is not None else stored_features(spark, data_dir)
    out = None
    for seg, name in winners(spark, data_dir).items():
        sel = select_segment(spark, data_dir, seg)
        res = sel.results[name]
        rows = feats.where(F.col("segment") == F.lit(seg))
        filled = rows.select("segment", "msno", *keep, *filled_inputs(rows, sel.fills))
        vec = VectorAssembler(inputCols=list(sel.fills), outputCol="features").transform(filled)
        s = score_rows(res.model, res.family, vec, ["segment", "msno", *keep])
        out = s if out is None else out.unionByName(s)
    return out


def batch_churn_scores(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Score every subscriber, write the scores as a Parquet table and return it."""
    path = out or output_path(spark, "batch_churn_scores", data_dir)
    scores = write_and_read(batch_scores(spark, data_dir), path, ["segment"])
    return scores.select("segment", "msno", "prediction", "prob_1", "score")


def unlabelled_member_scores(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Score the active subscribers whose outcome is not known yet, rank them by risk and write the table.

    Rank 1 of a segment is its highest score; equal scores share a rank.
    """
    new = feature_table_of(unlabelled_model_rows(spark, data_dir))
    scores = batch_scores(spark, data_dir, features=new).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranked = rank_from_highest(scores, ["segment"], "score", "risk_rank")
        columns = ["segment", "msno", "prediction", "prob_1", "score", "risk_rank"]
        return write_and_read(ranked.select(columns), out or output_path(spark, "unlabelled_member_scores", data_dir))
    finally:
        scores.unpersist()


def churn_score_bands(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Calibration of the winning models: observed churn per band of predicted score.

    Each segment's scores are cut at approximate ``bands``-quantiles (a score
    equal to a cut point falls in the lower band); per band the report gives
    subscribers, labelled subscribers, churners, the churn percentage and the
    score range and mean.  Rising churn across bands means the ranking works.
    """
    scored = batch_scores(spark, data_dir, keep=(LABEL,))
    qs = [i / bands for i in range(1, bands)]
    cuts = scored.groupBy("segment").agg(F.percentile_approx("score", qs, 10000).alias("_cuts"))
    banded = scored.join(cuts, "segment").withColumn(
        "band", (F.lit(1) + F.size(F.filter("_cuts", lambda c: c < F.col("score")))).cast("int")
    )
    return (
        banded.groupBy("segment", "band")
        .agg(
            F.count(F.lit(1)).alias("subscribers"),
            F.count(LABEL).alias("labelled"),
            F.count_if(F.col(LABEL) == 1).alias("churned"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.avg("score").alias("mean_score"),
        )
        .withColumn("churn_percentage", percentage("churned", "labelled"))
    )


# ---------------------------------------------------------------- whole-table training


def table_pipeline(df: DataFrame, label: str, exclude: list[str], seed: int = SEED) -> Pipeline:
    """A boosted-tree pipeline built from the table's schema, naming only the label.

    Dates become days since 1970-01-01, other numbers doubles, strings are
    indexed; missing values take the column's mean (0 without values), all
    as saved pipeline stages, so a reloaded model repeats the preparation.
    """
    numeric, strings = [], []
    for f in df.schema.fields:
        if f.name in exclude or f.name == label:
            continue
        if isinstance(f.dataType, (NumericType, DateType)):
            numeric.append(f)
        elif isinstance(f.dataType, (StringType, BooleanType)):
            strings.append(f.name)

    def as_number(f: StructField) -> str:
        if isinstance(f.dataType, DateType):
            return f"CAST(datediff(`{f.name}`, DATE'1970-01-01') AS DOUBLE)"
        return f"CAST(`{f.name}` AS DOUBLE)"

    means_row = df.agg(*[F.avg(F.expr(as_number(f))).alias(f.name) for f in numeric]).collect()[0]
    fills = {f.name: (0.0 if means_row[f.name] is None else float(means_row[f.name])) for f in numeric}
    selects = [f"coalesce({as_number(f)}, {fills[f.name]!r}) AS `{f.name}__num`" for f in numeric]
    keep = [f"`{c}`" for c in df.columns]
    sql = SQLTransformer(statement=f"SELECT {', '.join(keep + selects)} FROM __THIS__")
    stages = [sql]
    indexed = []
    for c in strings:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        indexed.append(f"{c}__idx")
    stages.append(SQLTransformer(statement=f"SELECT *, CAST(`{label}` AS DOUBLE) AS label FROM __THIS__"))
    stages.append(VectorAssembler(inputCols=[f"{f.name}__num" for f in numeric] + indexed, outputCol="features"))
    stages.append(GBTClassifier(seed=seed, featuresCol="features", labelCol="label"))
    return Pipeline(stages=stages)


def train_on_table(df: DataFrame, label: str, exclude: list[str]) -> PipelineModel:
    labelled = df.where(F.col(label).isNotNull())
    return table_pipeline(labelled, label, exclude).fit(labelled)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def score_saved_model(spark: SparkSession, path: str, df: DataFrame, label: str, key: str) -> DataFrame:
    """Load a saved model and return key, label and ``predicted_<label>`` for every row."""
    model = PipelineModel.load(path)
    return model.transform(df).select(key, label, F.col("prediction").cast("int").alias(f"predicted_{label}"))


def agreement(scored: DataFrame, label: str) -> DataFrame:
    """Rows, agreeing rows and the percentage of rows whose prediction equals the label."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(f"predicted_{label}") == F.col(label)).alias("agreeing"),
    ).withColumn("agreement_percent", F.lit(100.0) * F.col("agreeing") / F.col("rows"))


AUTOML_MODEL_NAME = "churn_boosted_trees"


def automl_scored_members(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Train boosted trees on the whole main-segment model table, save, reload and score it.

    The agreement between prediction and label is written next to the model
    as a one-row table (``<root>/automl_agreement``).
    """
    from churnscope.functions.codes import MAIN_SEGMENT
    from churnscope.plans.model_table import model_tables

    root = out or output_path(spark, "automl", data_dir)
    rows = model_tables(spark, data_dir).where(F.col("segment") == F.lit(MAIN_SEGMENT)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        model = train_on_table(rows, LABEL, exclude=["msno", "segment"])
        path = save_model(model, f"{root}/models/{AUTOML_MODEL_NAME}")
        scored = score_saved_model(spark, path, rows, LABEL, "msno")
        write_parquet(scored, f"{root}/scored_members")
        write_parquet(agreement(spark.read.parquet(f"{root}/scored_members"), LABEL), f"{root}/automl_agreement")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{root}/scored_members").select("msno", LABEL, f"predicted_{LABEL}")
