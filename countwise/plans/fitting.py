"""Objective and fitting queries over ``vectors`` and ``fit_rows``.

The objective is the squared distance from a point to each stored vector; its
mean over all vectors of one length is the loss of that length.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.objectives import constant_point, squared_distance
from countwise.functions.vectors import all_finite
from countwise.operators import fitting
from countwise.session import table_path

OBJECTIVE_POINT = 3.0
MEAN_LOSS_POINT = 0.0
FINITE_DIFFERENCE_STEP = 1e-4
MAX_ITERATIONS = 100
HISTORY = 3
FEATURES = 6
HUBER_LIMIT = 5.0

log = logging.getLogger(__name__)


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fitting.usable_vectors(spark.read.parquet(table_path(tables_dir, "vectors")))


def squared_distance_objective(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable vector: value and gradient of the squared distance from 3.0 everywhere."""
    rows = _usable(spark, tables_dir)
    obj = squared_distance(constant_point("v", OBJECTIVE_POINT), "v")
    return rows.select("vec_id", obj["value"].alias("value"), obj["gradient"].alias("gradient"))


def mean_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector length: the mean squared distance from the origin."""
    return fitting.mean_loss(_usable(spark, tables_dir), constant_point("v", MEAN_LOSS_POINT))


def mean_loss_and_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector length: mean loss and mean gradient at 3.0 everywhere, in one pass."""
    return fitting.loss_and_gradient(_usable(spark, tables_dir), constant_point("v", OBJECTIVE_POINT))


def numeric_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector length: the central-difference gradient of the mean loss at 3.0."""
    return fitting.numeric_gradient(
        _usable(spark, tables_dir), constant_point("v", OBJECTIVE_POINT), FINITE_DIFFERENCE_STEP
    )


def fit_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector length: the point minimising the mean squared distance, by L-BFGS."""
    fitted = fitting.fit_centroids(_usable(spark, tables_dir), MAX_ITERATIONS, HISTORY)
    return fitted.select("dim", "n", "point", "loss")


def least_squares_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares linear fit with intercept of the labelled rows."""
    rows = spark.read.parquet(table_path(tables_dir, "fit_rows"))
    return fitting.least_squares(rows, "features", "label", FEATURES)


def robust_fit_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's label as a linear model predicts it that gross outliers cannot distort."""
    rows = spark.read.parquet(table_path(tables_dir, "fit_rows"))
    fit = fitting.fit_huber(rows, "features", "label", "weight", FEATURES, HUBER_LIMIT)
    if fit is None:
        return rows.select("row_id", "label", F.lit(0.0).alias("prediction")).where("false")
    log.info("robust fit: %s", fit)
    if not fit.converged:
        raise RuntimeError(f"the fit did not converge: {fit}")
    usable = F.coalesce((F.size("features") == FEATURES) & all_finite("features"), F.lit(False))
    return rows.where(usable).select("row_id", "label", fit.predict("features").alias("prediction"))


_USABLE_SQL = """(SELECT vec_id, v, len(v)::INTEGER AS dim FROM vectors
  WHERE v IS NOT NULL AND list_count(v) = len(v)
    AND len(list_filter(v, lambda x: isnan(x) OR isinf(x))) = 0)"""

SQUARED_DISTANCE_OBJECTIVE_SQL = f"""
SELECT vec_id,
  list_reduce(list_prepend(0.0::DOUBLE, list_transform(v, lambda x: ({OBJECTIVE_POINT} - x) * ({OBJECTIVE_POINT} - x))), lambda a, b: a + b) AS value,
  list_transform(v, lambda x: 2.0 * ({OBJECTIVE_POINT} - x)) AS gradient
FROM {_USABLE_SQL}
"""

MEAN_LOSS_SQL = f"""
SELECT dim, count(*)::BIGINT AS n,
  avg(list_reduce(list_prepend(0.0::DOUBLE, list_transform(v, lambda x: ({MEAN_LOSS_POINT} - x) * ({MEAN_LOSS_POINT} - x))), lambda a, b: a + b)) AS value
FROM {_USABLE_SQL} WHERE dim >= 1 GROUP BY dim
"""

MEAN_LOSS_AND_GRADIENT_SQL = f"""
WITH u AS {_USABLE_SQL},
l AS (SELECT dim, count(*)::BIGINT AS n,
        avg(list_reduce(list_prepend(0.0::DOUBLE, list_transform(v, lambda x: ({OBJECTIVE_POINT} - x) * ({OBJECTIVE_POINT} - x))), lambda a, b: a + b)) AS value
      FROM u WHERE dim >= 1 GROUP BY dim),
c AS (SELECT dim, j, avg(2.0 * ({OBJECTIVE_POINT} - v[j + 1])) AS g
      FROM u, range(dim) AS r(j) WHERE dim >= 1 GROUP BY dim, j)
SELECT l.dim, l.n, l.value, (SELECT list(g ORDER BY j) FROM c WHERE c.dim = l.dim) AS gradient FROM l
"""
