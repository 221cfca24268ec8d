"""Objectives averaged over tables, and fitting by repeated passes over data.

The loss of a table at a point is the mean of a per-row loss, so every
evaluation is one Spark aggregate.  Vector means per group use MLlib's
``Summarizer`` (a mergeable aggregate), so no array is exploded into rows and
a group holding a third of the table still aggregates partially per task.

:func:`fit_centroids` runs L-BFGS (Liu and Nocedal, 1989) on the driver for
every vector length at once: the driver keeps only the current points and a
short history of steps, and each round of trial points is evaluated in one
aggregate over the cached input.
"""

from __future__ import annotations

from collections.abc import Callable, Generator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.functions.objectives import squared_distance_gradient, squared_distance_value
from countwise.functions.vectors import all_finite


def usable_vectors(df: DataFrame, col: str = "v") -> DataFrame:
    """Rows whose vector is present and finite, with ``dim`` = its length."""
    return df.filter(F.col(col).isNotNull() & all_finite(col)).withColumn("dim", F.size(col).cast("int"))


def mean_vector(col: Column) -> Column:
    """Elementwise mean of an ``array<double>`` column, as an aggregate."""
    return vector_to_array(Summarizer.mean(array_to_vector(col)))


def _points_by_dim(points: dict[int, list[float]]) -> Column:
    """A literal map from vector length to a point of that length."""
    items = []
    for dim, point in sorted(points.items()):
        items.append(F.lit(int(dim)))
        items.append(F.array(*[F.lit(float(x)) for x in point]).cast("array<double>"))
    return F.create_map(*items)


Loss = Callable[[Column], tuple[Column, Column]]


def squared_distance_loss(col: str = "v") -> Loss:
    """Per-row value and gradient of the squared distance to ``col``."""
    return lambda p: (squared_distance_value(p, col), squared_distance_gradient(p, col))


def loss_and_gradient(
    usable: DataFrame, point: Column, col: str = "v", loss: Loss | None = None
) -> DataFrame:
    """``dim, n, value, gradient``: mean loss and mean gradient at ``point`` per length.

    ``loss`` maps a point column to per-row ``(value, gradient)``; the default
    is the squared distance to ``col``.
    """
    loss = loss or squared_distance_loss(col)
    value, gradient = loss(F.col("__p"))
    return (
        usable.filter(F.col("dim") >= F.lit(1))
        .withColumn("__p", point)
        .groupBy("dim")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("value"), mean_vector(gradient).alias("gradient"))
    )


def mean_loss(usable: DataFrame, point: Column, col: str = "v", loss: Loss | None = None) -> DataFrame:
    """``dim, n, value``: mean loss at ``point`` per vector length (gradient-free)."""
    loss = loss or squared_distance_loss(col)
    value, _ = loss(F.col("__p"))
    return (
        usable.filter(F.col("dim") >= F.lit(1))
        .withColumn("__p", point)
        .groupBy("dim")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("value"))
    )


def numeric_gradient(
    usable: DataFrame,
    point: Column,
    step: float = 1e-4,
    col: str = "v",
    loss: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """``dim, n, gradient`` by central differences of the mean loss.

    For every coordinate ``j`` the mean loss is evaluated at
    ``point +- step * e_j`` (loss values only, no gradient formula), in one
    pass for all ``2d`` points, and differenced.  ``loss`` maps a point column
    to a per-row loss; by default it is the squared distance to ``col``, whose
    value at a shifted point is the value at ``point`` plus the change of the
    one coordinate term that moves, so the ``2d`` values cost O(d) per row.  A
    custom ``loss`` is evaluated afresh at every shifted point, O(d^2) per row.
    """
    h = float(step)
    p = F.col("__p")
    if loss is None:
        def term(x: Column, t: Column) -> Column:
            return (x - t) * (x - t)

        base = squared_distance_value(p, col)

        def shifted(sign: float) -> Column:
            moved = F.zip_with(
                p, F.col(col), lambda x, t: term(x + F.lit(sign * h), t) - term(x, t)
            )
            return F.transform(moved, lambda change: F.col("__base") + change)

        staged = usable.withColumn("__p", point).withColumn("__base", base)
    else:
        def shifted(sign: float) -> Column:
            return F.transform(
                p,
                lambda _, j: loss(F.transform(p, lambda x, i: F.when(i == j, x + F.lit(sign * h)).otherwise(x))),
            )

        staged = usable.withColumn("__p", point)
    sums = (
        staged.filter(F.col("dim") >= F.lit(1))
        .groupBy("dim")
        .agg(
            F.count(F.lit(1)).alias("n"),
            mean_vector(shifted(1.0)).alias("__plus"),
            mean_vector(shifted(-1.0)).alias("__minus"),
        )
    )
    return sums.select(
        "dim",
        "n",
        F.zip_with("__plus", "__minus", lambda a, b: (a - b) / F.lit(2.0 * h)).alias("gradient"),
    )


def lbfgs(
    x0: np.ndarray, max_iter: int = 100, memory: int = 3, gtol: float = 1e-12
) -> Generator[np.ndarray, tuple[float, np.ndarray], tuple[np.ndarray, float, bool, int]]:
    """L-BFGS with a backtracking (Armijo) line search, as a coroutine.

    It yields trial points and is sent ``(value, gradient)`` for each; it
    returns ``(point, value, converged, iterations)``.
    """
    x = np.asarray(x0, dtype=float)
    f, g = yield x
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for it in range(max_iter):
        if np.max(np.abs(g), initial=0.0) <= gtol * (1.0 + np.max(np.abs(x), initial=0.0)):
            return x, f, True, it
        q = g.copy()
        history = []
        for s, y in reversed(steps):
            rho = 1.0 / float(y @ s)
            a = rho * float(s @ q)
            q -= a * y
            history.append((rho, a, s, y))
        if steps:
            s, y = steps[-1]
            q *= float(s @ y) / float(y @ y)
        for rho, a, s, y in reversed(history):
            b = rho * float(y @ q)
            q += (a - b) * s
        d = -q
        slope = float(g @ d)
        if slope >= 0:
            d, slope = -g, -float(g @ g)
        t = 1.0
        while True:
            x_new = x + t * d
            f_new, g_new = yield x_new
            if f_new <= f + 1e-4 * t * slope or t < 1e-20:
                break
            t *= 0.5
        s, y = x_new - x, g_new - g
        if float(s @ y) > 1e-18:
            steps.append((s, y))
            steps = steps[-memory:]
        converged = abs(f - f_new) <= 1e-16 * max(1.0, abs(f)) and np.allclose(x, x_new, rtol=1e-15, atol=0)
        x, f, g = x_new, f_new, g_new
        if converged:
            return x, f, True, it + 1
    return x, f, False, max_iter


def minimize_by_group(
    data: DataFrame,
    group: str,
    starts: dict,
    loss: Loss,
    max_iter: int = 100,
    memory: int = 3,
) -> dict:
    """Minimise the mean per-row ``loss`` separately for every value of ``group``.

    ``starts`` maps each group value (an int or string) to its start point.
    ``loss`` maps a point column to per-row ``(value, gradient)`` columns.  One
    L-BFGS run per group lives on the driver; every round, the pending trial
    points of all groups go out as one literal map and come back as one
    aggregate (mean value and mean gradient per group).  Returns
    ``{group: (point, value, converged, iterations)}``.
    """
    runs = {g: lbfgs(np.asarray(x0, dtype=float), max_iter, memory) for g, x0 in starts.items()}
    trials = {g: next(run) for g, run in runs.items()}
    results: dict = {}
    while trials:
        items = []
        for g, point in sorted(trials.items()):
            items += [F.lit(g), F.array(*[F.lit(float(x)) for x in point]).cast("array<double>")]
        points = F.create_map(*items)
        value, gradient = loss(F.col("__p"))
        evaluated = (
            data.withColumn("__p", F.element_at(points, F.col(group)))
            .filter(F.col("__p").isNotNull())
            .groupBy(group)
            .agg(F.avg(value).alias("value"), mean_vector(gradient).alias("gradient"))
        )
        # One row per group still being fitted.
        values = {row[group]: (row.value, np.array(row.gradient)) for row in evaluated.collect()}
        next_trials = {}
        for g in trials:
            try:
                next_trials[g] = runs[g].send(values[g])
            except StopIteration as done:
                results[g] = done.value
        trials = next_trials
    return results


def fit(df: DataFrame, loss: Loss, w0, max_iter: int = 100, memory: int = 3) -> tuple[np.ndarray, float, bool, int]:
    """Minimise the mean of a per-row loss over the whole table from ``w0``."""
    data = df.withColumn("__all", F.lit(0)).persist()
    try:
        return minimize_by_group(data, "__all", {0: w0}, loss, max_iter, memory)[0]
    finally:
        data.unpersist()


def fit_centroids(usable: DataFrame, max_iter: int = 100, memory: int = 3, col: str = "v") -> DataFrame:
    """``dim, n, point, loss, iterations, converged`` for every vector length.

    Minimises the mean squared distance to the rows of each length, starting
    from the origin, all lengths in the same passes over the cached input.
    """
    spark: SparkSession = usable.sparkSession
    data = usable.filter(F.col("dim") >= F.lit(1)).select("dim", col).persist()
    try:
        # One row per vector length: the lengths are a handful of small integers.
        dims = {row.dim: row.n for row in data.groupBy("dim").agg(F.count(F.lit(1)).alias("n")).collect()}
        results = minimize_by_group(
            data, "dim", {d: np.zeros(d) for d in dims}, squared_distance_loss(col), max_iter, memory
        )
        rows = [
            (int(d), int(dims[d]), [float(x) for x in p], float(f), int(it), bool(ok))
            for d, (p, f, ok, it) in sorted(results.items())
        ]
    finally:
        data.unpersist()
    schema = T.StructType(
        [
            T.StructField("dim", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("point", T.ArrayType(T.DoubleType())),
            T.StructField("loss", T.DoubleType()),
            T.StructField("iterations", T.IntegerType()),
            T.StructField("converged", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def least_squares(df: DataFrame, features: str, label: str, width: int) -> DataFrame:
    """``n, intercept, coef, rmse`` of an ordinary least-squares fit with intercept.

    Rows need ``width`` finite features and a finite label.  The fit is MLlib's
    normal-equation solver: one distributed pass builds the Gram matrix, and
    the driver solves a ``(width + 1)``-square system.
    """
    spark = df.sparkSession
    rows = df.filter(
        F.col(features).isNotNull()
        & (F.size(features) == F.lit(width))
        & all_finite(features)
        & F.col(label).isNotNull()
        & ~F.isnan(label)
        & (F.abs(F.col(label)) != F.lit(float("inf")))
    ).select(array_to_vector(features).alias("features"), F.col(label).cast("double").alias("label"))
    model = LinearRegression(
        solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False
    ).fit(rows)
    coef = [float(c) for c in model.coefficients.toArray()]
    prediction = F.lit(float(model.intercept))
    for j, c in enumerate(coef):
        prediction = prediction + F.lit(c) * vector_to_array("features")[j]
    fit = rows.agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("label") - prediction, 2))).alias("rmse")
    ).first()
    schema = T.StructType(
        [
            T.StructField("n", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("coef", T.ArrayType(T.DoubleType())),
            T.StructField("rmse", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(int(fit.n), float(model.intercept), coef, float(fit.rmse))], schema)


@dataclass
class LinearFit:
    """A fitted linear model, the mean weighted loss at it, and whether the fit reached its minimum."""

    intercept: float
    coefficients: list[float]
    loss: float
    rows: int
    passes: int
    converged: bool

    def predict(self, features: str) -> Column:
        """The model's prediction for an ``array<double>`` column."""
        terms = F.zip_with(features, F.array(*map(F.lit, self.coefficients)), lambda x, c: x * c)
        return F.aggregate(terms, F.lit(self.intercept), lambda total, term: total + term)


def fit_huber(df: DataFrame, features: str, label: str, weight: str, width: int, limit: float, max_passes: int = 100) -> LinearFit | None:
    """Fit a linear model with intercept that gross outliers cannot distort.

    Minimises the weighted Huber loss: half the squared error up to ``limit``,
    growing in proportion beyond it.  Rows need ``width`` finite features, a
    finite label and a finite weight above 0; without any the result is None.

    Every pass over the cached rows is one aggregate of sums, from which the driver
    solves a system of ``width + 1`` equations: a Newton step, or, where that
    does not lower the loss, a reweighted least-squares step, which always does.
    """
    finite = lambda name: F.coalesce(F.abs(F.col(name)) < float("inf"), F.lit(False)) & ~F.isnan(name)
    usable = F.coalesce((F.size(features) == width) & all_finite(features), F.lit(False)) & finite(label) & finite(weight) & (F.col(weight) > 0)
    rows = df.where(usable).select(*[F.col(features)[j].alias(f"x{j}") for j in range(width)], F.col(label).alias("y"), F.col(weight).alias("w")).persist()
    try:
        names = [f"x{j}" for j in range(width)]
        start = rows.agg(F.count("*"), F.avg("w"), *[f(n) for n in names for f in (F.avg, F.stddev_pop)]).first()
        if not start[0]:
            return None
        # features of one scale keep the equations well conditioned
        means, spreads = np.array(start[2::2], float), np.array([s or 1.0 for s in start[3::2]], float)
        z = [F.lit(1.0), *[(F.col(n) - F.lit(float(m))) / F.lit(float(s)) for n, m, s in zip(names, means, spreads)]]
        scaled = rows.select(*[c.alias(f"z{j}") for j, c in enumerate(z)], "y", (F.col("w") / F.lit(start[1])).alias("w"))
        size = width + 1
        pairs = [(i, j) for i in range(size) for j in range(i + 1)]

        def evaluate(point: np.ndarray, limit: float) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
            """Loss, gradient, its Hessian and the matrix of the reweighted step, in one pass."""
            error = F.col("y") - sum((F.col(f"z{j}") * F.lit(float(c)) for j, c in enumerate(point)), F.lit(0.0))
            staged = scaled.withColumn("r", error).withColumn("far", F.abs("r") > limit)
            staged = staged.withColumn("pull", F.when(F.col("far"), F.signum("r") * limit).otherwise(F.col("r")) * F.col("w"))
            staged = staged.withColumn("inside", F.when(F.col("far"), 0.0).otherwise(F.col("w"))).withColumn("eased", F.when(F.col("far"), F.col("w") * limit / F.abs("r")).otherwise(F.col("w")))
            loss = F.when(F.col("far"), F.lit(limit) * F.abs("r") - limit * limit / 2 if limit < float("inf") else F.lit(0.0)).otherwise(F.col("r") * F.col("r") / 2)
            sums = [F.avg(loss * F.col("w")), *[F.avg(-F.col("pull") * F.col(f"z{j}")) for j in range(size)]]
            sums += [F.avg(F.col(kind) * F.col(f"z{i}") * F.col(f"z{j}")) for kind in ("inside", "eased") for i, j in pairs]
            found = np.array(staged.agg(*sums).first(), float)
            matrices = np.zeros((2, size, size))
            for at, (i, j) in enumerate(pairs):
                matrices[:, i, j] = matrices[:, j, i] = found[1 + size + at], found[1 + size + len(pairs) + at]
            return found[0], found[1 : 1 + size], *matrices

        step = lambda matrix, gradient: -np.linalg.lstsq(matrix, gradient, rcond=1e-12)[0]
        _, gradient, _, matrix = evaluate(np.zeros(size), 1e300)
        point = step(matrix, gradient)
        loss, gradient, inside, eased = evaluate(point, limit)
        passes, converged = 2, False
        while passes < max_passes and not converged:
            for matrix in (inside, eased):
                move = step(matrix, gradient)
                trial = evaluate(point + move, limit)
                passes += 1
                if trial[0] < loss:
                    break
            # features are scaled, so this is the change of a typical prediction
            converged = bool(np.abs(move).max() <= 1e-9 * (1 + np.abs(point).max()))
            if trial[0] < loss:
                point, (loss, gradient, inside, eased) = point + move, trial
            elif not converged:
                # no step lowers the loss any more: the minimum, up to rounding
                converged = bool(-gradient @ move <= 1e-12 * (1 + loss))
                break
    finally:
        rows.unpersist()
    coefficients = point[1:] / spreads
    return LinearFit(float(point[0] - coefficients @ means), coefficients.tolist(), float(loss), start[0], passes, converged)
