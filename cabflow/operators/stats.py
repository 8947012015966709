"""Statistics over trips: sketches, sampling, least squares and outlier trimming.

All of it runs as Spark aggregates: sketches merge map-side (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles), the regression
needs one pass of sums, and iterative trimming repeats one aggregate per
round over a checkpointed single-column input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.columns import pickup_hour, round_half_up
from cabflow.schema import DURATION, SOURCE_FILE, TRIP_KEY


def _null_mask(cols: list[str]) -> Column:
    """Bit i set when column i is NULL, so tuples that differ only in which
    field is NULL never hash alike."""
    mask = F.lit(0)
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def approx_distinct_keys(df: DataFrame, keys: list[str] | None = None, rsd: float = 0.02) -> DataFrame:
    """Estimated number of distinct key tuples (NULLs equal), with relative
    standard error ``rsd``, from a HyperLogLog++ sketch merged across tasks.

    Repeats hash to the same register, so they never inflate the estimate.
    """
    ks = [k for k in (keys or TRIP_KEY) if k in df.columns]
    tup = F.struct(*[F.col(k) for k in ks], _null_mask(ks).alias("__nulls"))
    return df.agg(F.approx_count_distinct(tup, rsd).cast("bigint").alias("approx_distinct_keys"))


QUANTILE_COLUMNS = ["fare_amount", "trip_distance", DURATION, "total_amount"]
QUANTILES = [0.5, 0.9, 0.99]


def approx_quantiles(
    df: DataFrame,
    columns: list[str] | None = None,
    quantiles: list[float] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per column as ``(column_name, quantile, value)``.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error
    is at most ``1/accuracy`` of the non-NULL count (1e-4 by default).  All
    columns are summarised in the same single aggregate.
    """
    cols = columns or QUANTILE_COLUMNS
    qs = quantiles or QUANTILES
    wide = df.agg(*[F.percentile_approx(F.col(c), qs, accuracy).alias(c) for c in cols])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("quantile"), F.col(c)[i].alias("value"))
            for c in cols
            for i, q in enumerate(qs)
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def approx_median_by(df: DataFrame, keys: list[Column], value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate median of ``value`` per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.percentile_approx(F.col(value), 0.5, accuracy).alias("median_fare"),
    )


def zone_hour_median_fare(processed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Trips and approximate median fare per pickup zone and hour of day."""
    return approx_median_by(processed, [F.col("PULocationID"), pickup_hour().alias("pickup_hour")], "fare_amount", accuracy)


def _uniform(key: list[str], seed: int) -> Column:
    """A per-row number in [0, 1) from a hash of the row's key and the seed.

    Unlike ``rand``, it does not depend on how rows are spread over tasks, so
    the same input and seed select the same rows on any cluster.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key], _null_mask(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 42, key: list[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    ``key`` must identify rows (the trip key does for processed trips); every
    stratum (for example each pickup month) is then sampled at the same rate.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(_uniform(key or TRIP_KEY, seed) < F.lit(fraction))


def fare_linear_model(
    processed: DataFrame,
    max_distance: float = 100.0,
    max_duration: float = 300.0,
) -> DataFrame:
    """Least-squares fit of fare on distance and duration over plausible trips.

    One aggregate gathers the means, variances and covariances (Spark's
    streaming, numerically stable forms); the 2x2 normal equations are then
    solved in closed form inside the same plan, so the result is a one-row
    DataFrame and nothing is collected.  ``r2`` is the explained share of the
    fare's variance.
    """
    x1, x2, y = F.col("trip_distance"), F.col(DURATION), F.col("fare_amount")
    plausible = (x1 > 0) & (x1 <= max_distance) & (x2 > 0) & (x2 <= max_duration) & y.isNotNull()
    m = processed.where(plausible & ~F.isnan(x1) & ~F.isnan(x2) & ~F.isnan(y)).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.avg(y).alias("my"),
        F.var_pop(x1).alias("v11"),
        F.var_pop(x2).alias("v22"),
        F.covar_pop(x1, x2).alias("v12"),
        F.covar_pop(x1, y).alias("c1"),
        F.covar_pop(x2, y).alias("c2"),
        F.var_pop(y).alias("vy"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    # NULL where one row or collinear rows leave the coefficients undetermined
    b1 = F.try_divide(F.col("c1") * F.col("v22") - F.col("c2") * F.col("v12"), det)
    b2 = F.try_divide(F.col("c2") * F.col("v11") - F.col("c1") * F.col("v12"), det)
    return m.select(
        F.col("n").cast("bigint"),
        (F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")).alias("intercept"),
        b1.alias("coef_distance"),
        b2.alias("coef_duration"),
        F.try_divide(b1 * F.col("c1") + b2 * F.col("c2"), F.col("vy")).alias("r2"),
    )


def sigma_clip(values: DataFrame, column: str = "x", k: float = 3.0) -> DataFrame:
    """Trim values farther than ``k`` sample standard deviations from the mean
    until a round removes nothing.

    Each round is one aggregate (count, mean, stddev) over the rows inside
    every bound found so far; the set only shrinks, so an unchanged count
    means nothing was removed.  ``values`` should be materialised (written or
    checkpointed) by the caller, since it is read once per round.  Returns
    ``start_rows, kept_rows, rounds, mean, stddev``.
    """
    x = F.col(column)
    cond = F.lit(True)
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("m"), F.stddev_samp(x).alias("s")).first()
    start = stats["n"]
    prev_n, m, s = stats["n"], stats["m"], stats["s"]
    rounds = 1
    while True:
        if m is None or s is None:
            bound = F.lit(False)
        else:
            bound = F.abs(x - F.lit(m)) <= F.lit(k * s)
        cond = cond & bound
        nxt = values.where(cond).agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("m"), F.stddev_samp(x).alias("s")).first()
        if nxt["n"] == prev_n:
            break
        prev_n, m, s = nxt["n"], nxt["m"], nxt["s"]
        rounds += 1
    spark = values.sparkSession
    schema = T.StructType(
        [
            T.StructField("start_rows", T.LongType()),
            T.StructField("kept_rows", T.LongType()),
            T.StructField("rounds", T.IntegerType()),
            T.StructField("mean", T.DoubleType()),
            T.StructField("stddev", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(int(start), int(prev_n), rounds, m, s)], schema)


def fare_per_mile(processed: DataFrame) -> DataFrame:
    """Per-trip fare per mile as ``x``, leaving out NULL, NaN and infinite ratios."""
    x = F.try_divide(F.col("fare_amount"), F.col("trip_distance"))
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return processed.select(x.alias("x")).where(finite)


FARE_PARTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]


def total_amount_mismatch(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Rows whose total differs from the sum of its parts by more than ``tolerance``.

    A NULL part counts as 0.  The difference is judged on its decimal value,
    so floating-point noise in the sum cannot tip a row across the tolerance;
    NaN and infinite differences count as differing.
    """
    parts = None
    for c in FARE_PARTS:
        term = F.coalesce(F.col(c), F.lit(0.0))
        parts = term if parts is None else parts + term
    diff = F.col("total_amount") - parts
    exact = F.abs(diff.try_cast("decimal(38,10)")) > F.lit(tolerance)
    differs = F.coalesce(exact, F.abs(diff) > F.lit(tolerance))
    return raw.where(F.col("total_amount").isNotNull() & F.col("fare_amount").isNotNull() & differs).select(
        *TRIP_KEY,
        SOURCE_FILE,
        "total_amount",
        round_half_up(parts, 2).alias("parts"),
        round_half_up(diff, 2).alias("difference"),
    )
