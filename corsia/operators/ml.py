"""Model pipelines, seeded splits, cross-validation and evaluation metrics.

Scalers live inside the fitted pipeline, are fitted on training rows only, and
travel with the model when it is saved, so scoring new rows needs no label and
no refit.  Metrics are single aggregations over the scored rows.
"""

from __future__ import annotations

import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corsia.functions.hashing import hash_fold, split_side
from corsia.operators.stores import committed_versions
from corsia.workspace import mark_complete


def labelled_rows(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Distinct rows with a label and every feature present; ``label`` as double."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.distinct().where(cond).withColumn("label", F.col(label).cast("double"))


def unlabelled_rows(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Distinct rows with no label yet and every feature present."""
    cond = F.col(label).isNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.distinct().where(cond)


def with_side(df: DataFrame, key: str, train_share: float = 0.7, seed: int = 42) -> DataFrame:
    """Stable hash split into 'train' and 'test' (see ``corsia.functions.hashing``)."""
    return df.withColumn("side", split_side(key, train_share, seed))


def feature_stages(features: list[str]) -> list:
    """Assemble the features in order, then standardize with mean and sample deviation."""
    return [VectorAssembler(inputCols=features, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True,
                           withStd=True)]


def fit_pipeline(train: DataFrame, features: list[str], estimator=None) -> PipelineModel:
    stages = feature_stages(features) + ([estimator] if estimator is not None else [])
    return Pipeline(stages=stages).fit(train)


def standardized(model: PipelineModel, rows: DataFrame, features: list[str],
                 keep: list[str]) -> DataFrame:
    """``keep`` columns plus one ``z_<feature>`` column per feature."""
    arr = vector_to_array(F.col("features"))
    return model.transform(rows).select(*keep, *[arr[i].alias(f"z_{f}")
                                                for i, f in enumerate(features)])


def churn_probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


def scored_classes(model: PipelineModel, rows: DataFrame, key: str) -> DataFrame:
    """Probability of the positive class and ``prediction = probability > 0.5``."""
    out = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    cols = [key, p.alias("probability"), (p > 0.5).cast("double").alias("prediction")]
    if "label" in rows.columns:
        cols.append("label")
    return out.select(*cols)


def auc(scored: DataFrame, score: str, label: str = "label") -> float:
    """Exact area under ROC: ties in score count one half (no binning)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                       metricName="areaUnderROC", numBins=0)
    return ev.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                     F.col(label).cast("double").alias(label)))


def classification_metrics(scored: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 of a 0/1 prediction, in one pass."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    counts = scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def f1(pr: Column, rc: Column) -> Column:
        return F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    prec1, rec1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    prec0, rec0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    w1, w0 = ratio(tp + fn, n), ratio(tn + fp, n)
    return counts.select(
        ratio(tp + tn, n).alias("accuracy"),
        (w1 * prec1 + w0 * prec0).alias("weighted_precision"),
        (w1 * rec1 + w0 * rec0).alias("weighted_recall"),
        (w1 * f1(prec1, rec1) + w0 * f1(prec0, rec0)).alias("weighted_f1"))


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """``n``, RMSE, MAE and R squared in one aggregation."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("_mse"),
                     F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("_sse"),
                     F.var_pop(F.col(label).cast("double")).alias("_var"))
    return agg.select("n", F.sqrt("_mse").alias("rmse"), "mae",
                      (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("n")))
                      .alias("r2"))


def sized_for_fitting(df: DataFrame) -> DataFrame:
    """``df`` persisted in partitions of the size that adaptive execution aims at.

    Iterative fits run a job per iteration over every partition, so a small training
    set should not be spread over many.
    """
    return df.hint("rebalance").persist()


def with_folds(df: DataFrame, key: str, folds: int = 3, seed: int = 7) -> DataFrame:
    """A seeded, key-hashed fold column; stable under repartitioning."""
    return df.withColumn("fold", hash_fold(key, folds, seed))


def check_folds(df: DataFrame, folds: int = 3) -> None:
    """Raise unless every fold holds both labels (a one-class fold has no AUC)."""
    per = df.groupBy("fold").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                 F.count_if(F.col("label") == 0).alias("neg"))
    bad = per.where((F.col("pos") == 0) | (F.col("neg") == 0)).count()
    if per.count() != folds or bad:
        raise ValueError("every fold needs rows of both labels")


def _auc_evaluator() -> BinaryClassificationEvaluator:
    # Rank by the positive-class probability: a tree's raw prediction is leaf
    # counts, which do not order rows by churn share.
    return BinaryClassificationEvaluator(rawPredictionCol="probability", metricName="areaUnderROC",
                                         numBins=0)


def cross_validate(train: DataFrame, features: list[str], estimator, grid: list[dict],
                   folds: int = 3) -> CrossValidatorModel:
    """Grid search by cross-validation on AUC, refitting the best point on ``train``.

    The ``fold`` column of ``train`` names the fold that each row validates.  The scaler is part
    of the pipeline, so each fold fits its own.
    """
    search = CrossValidator(estimator=Pipeline(stages=feature_stages(features) + [estimator]),
                            estimatorParamMaps=[{getattr(estimator, k): v for k, v in point.items()} for point in grid],
                            evaluator=_auc_evaluator(), numFolds=folds, foldCol="fold", parallelism=1)
    return search.fit(train)


def grid_table(spark: SparkSession, cv_model, grid: list[dict], names: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per grid point with ``mean_auc`` and ``best`` on the single best point."""
    metrics = list(cv_model.avgMetrics)
    best = max(range(len(metrics)), key=metrics.__getitem__)
    rows = [tuple(point[p] for p in names) + (float(metrics[i]), i == best)
            for i, point in enumerate(grid)]
    schema = ", ".join(f"{alias} {typ}" for alias, typ in names.values())
    return spark.createDataFrame(rows, schema + ", mean_auc double, best boolean")


def linear_summary(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    """Coefficients by feature name plus the intercept of a fitted linear stage."""
    last = model.stages[-1]
    coef = [float(c) for c in last.coefficients.toArray()]
    rows = [(f, c) for f, c in zip(features, coef)] + [("intercept", float(last.intercept))]
    return spark.createDataFrame(rows, "term string, value double")


def tree_summary(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    """Depth, node count and the non-zero feature importances by name of a fitted tree."""
    tree = model.stages[-1]
    imp = tree.featureImportances.toArray()
    rows = [("depth", None, float(tree.depth)), ("nodes", None, float(tree.numNodes))]
    rows += [("importance", f, float(v)) for f, v in zip(features, imp) if v != 0]
    return spark.createDataFrame(rows, "measure string, feature string, value double")


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def publish_model(spark: SparkSession, model: PipelineModel, store: str) -> None:
    """Make a fitted pipeline the store's model; a failed save leaves the last one in force."""
    path = f"{store}/{time.time_ns():020d}"
    save_model(model, path)
    mark_complete(spark, path)


def published_model(spark: SparkSession, store: str) -> PipelineModel:
    """The pipeline published last."""
    versions = committed_versions(spark, store)
    if not versions:
        raise FileNotFoundError(f"no model in {store}: train one first")
    return load_model(versions[-1])
