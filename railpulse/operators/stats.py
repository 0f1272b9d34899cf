"""Relating complaints to delay, traffic and rain on the hourly dataset.

Both measures are computed from sufficient statistics gathered in one Spark
aggregation; only a handful of numbers reach the driver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def correlations(hourly: DataFrame, xs=("avg_delay", "n_trains", "rain_mm"), y: str = "n_complaints") -> DataFrame:
    """Pearson correlation of ``y`` with each column of ``xs`` over rows where both are set.

    ``r`` is null when fewer than two rows qualify or either column is constant
    over them. The coefficient is built from population covariance and
    variances, guarded so a constant column never divides by zero.
    """
    aggs = []
    for i, x in enumerate(xs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv = F.when(both, F.col(x).cast("double"))
        yv = F.when(both, F.col(y).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.covar_pop(xv, yv).alias(f"c{i}"),
            F.var_pop(xv).alias(f"vx{i}"),
            F.var_pop(yv).alias(f"vy{i}"),
        ]
    sums = hourly.agg(*aggs)
    rows = []
    for i, x in enumerate(xs):
        n, c, vx, vy = (F.col(f"{k}{i}") for k in ("n", "c", "vx", "vy"))
        r = F.when((n >= 2) & (vx > 0) & (vy > 0), F.try_divide(c, F.sqrt(vx * vy)))
        r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
        rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), n.cast("long").alias("n"), r.alias("r")))
    return sums.select(F.explode(F.array(*rows)).alias("t")).select("t.*")


def linear_model(
    spark: SparkSession,
    hourly: DataFrame,
    y: str = "n_complaints",
    xs=("avg_delay", "n_trains", "rain_mm"),
) -> DataFrame:
    """Ordinary least squares with intercept of ``y`` on ``xs`` over rows where all are set.

    The cross-product matrix X'X, X'y and y'y are summed in one distributed
    aggregation; the small (k+1)x(k+1) system is then solved on the driver.
    Returns one row per term (intercept first) with the coefficient, the rows
    used and the R^2 of the fit. Collinear predictors raise an error.
    """
    import numpy as np

    complete = hourly.filter(F.col(y).isNotNull())
    for x in xs:
        complete = complete.filter(F.col(x).isNotNull())
    cols = [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]
    yv = F.col(y).cast("double")
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(yv * yv).alias("yy")]
    for i in range(k):
        aggs.append(F.sum(cols[i] * yv).alias(f"xy{i}"))
        for j in range(i, k):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx{i}_{j}"))
    stats = complete.agg(*aggs).first()
    n = int(stats["n"])
    terms = ["intercept", *xs]
    schema = T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("r2", T.DoubleType()),
    ])
    if n == 0:
        return spark.createDataFrame([(t, None, 0, None) for t in terms], schema)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = stats[f"xy{i}"]
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = stats[f"xx{i}_{j}"]
    if np.linalg.matrix_rank(xtx) < k:
        raise ValueError("predictors are collinear over the rows used; the fit is undefined")
    beta = np.linalg.solve(xtx, xty)
    yy = float(stats["yy"])
    mean_y = xty[0] / n
    sst = yy - n * mean_y * mean_y
    sse = yy - 2 * beta @ xty + beta @ xtx @ beta
    r2 = float(1.0 - sse / sst) if sst > 0 else None
    return spark.createDataFrame(
        [(t, float(b), n, r2) for t, b in zip(terms, beta)], schema
    )
