"""House-price jobs: split and features, linear and tree regressors, metrics and scoring."""

from __future__ import annotations

from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corsia.operators import ml
from corsia.plans.common import table
from corsia.workspace import run_dir, store_dir

FEATURES = ["area_m2", "rooms", "bathrooms", "year_built", "has_garage", "distance_center_km"]
KEY = "sale_id"

# Settings of the course's regressors.
LINEAR = {"maxIter": 100, "regParam": 0.1, "elasticNetParam": 0.8}
TREE = {"maxDepth": 5, "maxBins": 32}


def linear() -> LinearRegression:
    return LinearRegression(**LINEAR)


def tree() -> DecisionTreeRegressor:
    return DecisionTreeRegressor(impurity="variance", seed=42, **TREE)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ml.labelled_rows(table(spark, data_dir, "house_sales"), FEATURES, "price")
    return ml.with_side(rows, KEY)


def sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = labelled(spark, data_dir)
    return rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")


def house_feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled(spark, data_dir)
    model = ml.fit_pipeline(rows.where(F.col("side") == "train"), FEATURES)
    return ml.standardized(model, rows, FEATURES, [KEY, "side", "label"])


def fit_linear(spark: SparkSession, data_dir: str):
    train, test = sides(spark, data_dir)
    return ml.fit_pipeline(train, FEATURES, linear()), test


def fit_tree(spark: SparkSession, data_dir: str):
    train, test = sides(spark, data_dir)
    return ml.fit_pipeline(train, FEATURES, tree()), test


def house_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    model, test = fit_linear(spark, data_dir)
    return model.transform(test).select(KEY, "prediction")


def house_linear_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and intercept of the price regression."""
    model, _ = fit_linear(spark, data_dir)
    return ml.linear_summary(spark, model, FEATURES)


def house_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    model, test = fit_tree(spark, data_dir)
    return model.transform(test).select(KEY, "prediction")


def house_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, node count and non-zero feature importances of the price tree."""
    model, _ = fit_tree(spark, data_dir)
    return ml.tree_summary(spark, model, FEATURES)


def house_list_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = (table(spark, data_dir, "house_sales").distinct()
            .where(F.col("price").isNotNull() & F.col("list_price").isNotNull()))
    return ml.regression_metrics(rows, "price", "list_price")


def compare_house_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both regressors on the training side, save them, and report test metrics."""
    folder = run_dir(spark, "compare_house_models")
    train, test = sides(spark, data_dir)
    train = train.persist()
    out = None
    for name, est in (("linear", linear()), ("tree", tree())):
        model = ml.fit_pipeline(train, FEATURES, est)
        ml.save_model(model, f"{folder}/{name}")
        row = (ml.regression_metrics(model.transform(test))
               .select(F.lit(name).alias("model"), "rmse", "mae", "r2").checkpoint())
        out = row if out is None else out.unionByName(row)
    train.unpersist()
    return out


def train_price_model(spark: SparkSession, data_dir: str) -> None:
    """Fit the linear pipeline and publish it for scoring jobs."""
    model, _ = fit_linear(spark, data_dir)
    ml.publish_model(spark, model, store_dir(spark, "price_model", data_dir))


def price_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price listings not sold yet by the published pipeline; trains nothing."""
    model = ml.published_model(spark, store_dir(spark, "price_model", data_dir))
    rows = ml.unlabelled_rows(table(spark, data_dir, "house_sales"), FEATURES, "price")
    return model.transform(rows).select(KEY, "prediction")


def score_unsold_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the price pipeline, then run the pricing job on it."""
    train_price_model(spark, data_dir)
    return price_listings(spark, data_dir)


# Expected results, as DuckDB SQL.
HOUSE_LABELLED_SQL = """
WITH l AS (
  SELECT DISTINCT * FROM house_sales
  WHERE price IS NOT NULL AND area_m2 IS NOT NULL AND rooms IS NOT NULL AND bathrooms IS NOT NULL
    AND year_built IS NOT NULL AND has_garage IS NOT NULL AND distance_center_km IS NOT NULL
), s AS (
  SELECT *, CAST(price AS DOUBLE) AS label,
         CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(sale_id AS VARCHAR)), 1, 8)) AS UBIGINT)
                   / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS side
  FROM l
)"""

HOUSE_FEATURE_PREP_SQL = HOUSE_LABELLED_SQL + """, st AS (
  SELECT """ + ", ".join(f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in FEATURES) + """
  FROM s WHERE side = 'train'
)
SELECT sale_id, side, label, """ + ", ".join(
    f"CASE WHEN s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS z_{f}" for f in FEATURES) + """
FROM s, st"""

HOUSE_LIST_PRICE_METRICS_SQL = """
WITH l AS (SELECT DISTINCT * FROM house_sales WHERE price IS NOT NULL AND list_price IS NOT NULL)
SELECT count(*) AS n, sqrt(avg(power(list_price - price, 2))) AS rmse,
       avg(abs(list_price - price)) AS mae,
       1 - sum(power(list_price - price, 2)) / (var_pop(price) * count(*)) AS r2
FROM l"""
