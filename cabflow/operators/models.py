"""Models over processed trips, trained and scored with Spark ML.

Training runs as distributed Spark ML jobs (k-means||, random forests,
logistic regression); features are assembled from built-in column
expressions.  Train and test rows are split by a hash of the trip key, so
the split is reproducible and independent of partitioning, and every model
reports its accuracy on the held-out rows next to a trivial baseline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.columns import pickup_hour
from cabflow.schema import DURATION, PICKUP, TRIP_KEY

CLUSTER_FEATURES = ["pickup_hour", "trip_distance", DURATION, "fare_amount"]


def _reloaded(model: PipelineModel, spark, name: str) -> PipelineModel:
    """The fitted pipeline written to the shared work folder and read back.

    A freshly fitted model keeps its training summary, which refers to the
    session; when the session cannot be serialized (it has run observed
    metrics, for instance) scoring would fail to ship the model to tasks.
    The reloaded copy has no summary, and the written model is also a record
    of what was scored.
    """
    from cabflow.sources.layout import fresh_dir

    path = fresh_dir(spark, f"model-{name}")
    model.write().save(path)
    return PipelineModel.load(path)


def _finite(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return cond


#: Largest distance in miles and duration in minutes of a trip that the models are fitted on.
MAX_MILES, MAX_MINUTES = 100.0, 300.0


def _usable(df: DataFrame, max_miles: float, max_minutes: float) -> tuple[DataFrame, Column]:
    """Trips with finite features, and the number of the others, ``left_out`` in each result.

    ``typical`` marks the trips inside the given ranges.  Models are fitted on
    these only, as one trip of 300,000 miles would set the scale of all
    distances; every usable trip is scored.
    """
    timed = DURATION in df.columns  # payments have no drop-off time
    finite = _finite("trip_distance", "fare_amount", *([DURATION] if timed else []))
    typical = (F.col("trip_distance") > 0) & (F.col("trip_distance") <= max_miles)
    if timed:
        typical = typical & (F.col(DURATION) > 0) & (F.col(DURATION) <= max_minutes)
    return df.where(finite).withColumn("typical", typical), F.lit(df.where(~finite).count())


def holdout_flag(test_share: float = 0.2, seed: int = 7, key: list[str] | None = None) -> Column:
    """True for the rows that form the test set, from a hash of the trip key."""
    cols = [F.col(k) for k in (key or TRIP_KEY)]
    h = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1_000_000)).cast("double") / 1_000_000.0
    return h < F.lit(test_share)


def trip_clusters(
    processed: DataFrame, k: int = 8, seed: int = 11, max_iter: int = 40,
    max_miles: float = MAX_MILES, max_minutes: float = MAX_MINUTES,
) -> DataFrame:
    """Segment trips by pickup hour, distance, duration and fare with k-means.

    Features are standardised so that no unit dominates.  One row per
    cluster: size, the centroid in original units (the means of its typical
    members), and the mean squared distance to it in standardised units, of
    the ``typical_trips`` and, as ``mean_sq_distance_all``, of all members.
    ``converged`` is false if ``max_iter`` rounds ended the search.
    """
    usable, left_out = _usable(processed, max_miles, max_minutes)
    data = usable.withColumn("pickup_hour", pickup_hour().cast("double"))
    assembler = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, km]).fit(data.where("typical"))
    scored = model.transform(data)
    centers = model.stages[-1].clusterCenters()
    converged = model.stages[-1].summary.numIter < max_iter
    sq = None
    for i, _ in enumerate(CLUSTER_FEATURES):
        ci = F.element_at(F.array(*[F.lit(float(c[i])) for c in centers]), F.col("cluster") + 1)
        d = (F.col("f")[i] - ci) * (F.col("f")[i] - ci)
        sq = d if sq is None else sq + d
    from pyspark.ml.functions import vector_to_array

    return (
        scored.withColumn("f", vector_to_array("features"))
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if("typical").alias("typical_trips"),
            *[F.avg(F.when(F.col("typical"), F.col(c))).alias(f"mean_{c}") for c in CLUSTER_FEATURES],
            F.avg(F.when(F.col("typical"), sq)).alias("mean_sq_distance"),
            F.avg(sq).alias("mean_sq_distance_all"),
        )
        .withColumn("left_out", left_out)
        .withColumn("converged", F.lit(converged))
        .orderBy("cluster")
    )


def trip_duration_model(
    processed: DataFrame, test_share: float = 0.2, seed: int = 7,
    max_miles: float = MAX_MILES, max_minutes: float = MAX_MINUTES,
) -> DataFrame:
    """Predict trip duration from pickup zone, drop-off zone, hour and distance.

    A random forest is trained on the typical training rows; the result lists,
    for the train and the held-out test rows, the count, RMSE and MAE in
    minutes, and the RMSE of always predicting the training mean (the
    baseline).  The columns ``typical_*`` are the same for typical trips only.
    ``left_out`` counts trips that lack a feature.
    """
    usable, _ = _usable(processed.where(_finite("PULocationID", "DOLocationID")), max_miles, max_minutes)
    left_out = F.lit(processed.count() - usable.count())
    data = (
        usable
        .withColumn("pickup_hour", pickup_hour().cast("double"))
        .withColumn("split", F.when(holdout_flag(test_share, seed), "test").otherwise("train"))
    )
    feats = VectorAssembler(
        inputCols=["PULocationID", "DOLocationID", "pickup_hour", "trip_distance"], outputCol="features"
    )
    rf = RandomForestRegressor(labelCol=DURATION, featuresCol="features", numTrees=30, maxDepth=8, maxBins=300,
                               seed=seed)
    train = data.where((F.col("split") == "train") & F.col("typical"))
    model = Pipeline(stages=[feats, rf]).fit(train)
    mean_train = train.agg(F.avg(DURATION)).first()[0]
    pred = model.transform(data)
    err = F.col("prediction") - F.col(DURATION)
    base = F.lit(mean_train) - F.col(DURATION)

    def errors(prefix: str, among: Column) -> list[Column]:
        e, b = F.when(among, err), F.when(among, base)
        figures = {"n": F.count(e), "rmse": F.sqrt(F.avg(e * e)), "mae": F.avg(F.abs(e)), "baseline_rmse": F.sqrt(F.avg(b * b))}
        return [value.alias(prefix + name) for name, value in figures.items()]

    return pred.groupBy("split").agg(*errors("", F.lit(True)), *errors("typical_", F.col("typical"))).withColumn("left_out", left_out)


CARD = 1


def card_payments(payments: DataFrame) -> DataFrame:
    """Payments of the card terminals' own feed, as the tip classifier takes them.

    Payments sent again under a new id are one payment; reversals and fares of
    zero are none.
    """
    content = [c for c in payments.columns if c != "payment_id"]
    return payments.where(F.col("fare_amount") > 0).groupBy(*content).agg(F.lit(CARD).alias("payment_type"))


def tip_presence_classifier(
    processed: DataFrame, test_share: float = 0.2, seed: int = 7,
    max_miles: float = MAX_MILES, max_minutes: float = MAX_MINUTES,
) -> DataFrame:
    """Whether a card trip gets a tip, from zone, hour, distance, fare and passengers.

    Label: ``tip_amount > 0``.  Zones and hours are one-hot encoded, distance
    and fare also count by their logarithm, and a
    logistic regression is fitted on the typical training rows.  Per split: rows,
    share of tipped trips, area under the ROC curve, accuracy at 0.5, and the
    accuracy of always predicting the majority class of the training rows.
    ``left_out`` counts card trips that lack a feature or the tip.
    """
    cards = processed.where(F.col("payment_type") == CARD)
    known = _finite("tip_amount", "PULocationID", "passenger_count")
    usable, _ = _usable(cards.where(known), max_miles, max_minutes)
    left_out = F.lit(cards.count() - usable.count())
    data = (
        usable
        .withColumn("log_distance", F.log1p(F.greatest("trip_distance", F.lit(0.0))))
        .withColumn("log_fare", F.log1p(F.greatest("fare_amount", F.lit(0.0))))
        .withColumn("label", (F.col("tip_amount") > 0).cast("double"))
        .withColumn("pickup_hour", pickup_hour())
        .withColumn("split", F.when(holdout_flag(test_share, seed, [k for k in TRIP_KEY if k in processed.columns]), "test").otherwise("train"))
    )
    enc = OneHotEncoder(inputCols=["PULocationID", "pickup_hour"], outputCols=["zone_vec", "hour_vec"],
                        handleInvalid="keep")
    feats = VectorAssembler(
        inputCols=["zone_vec", "hour_vec", "trip_distance", "log_distance", "fare_amount", "log_fare", "passenger_count"],
        outputCol="raw",
    )
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    train = data.where((F.col("split") == "train") & F.col("typical"))
    model = _reloaded(Pipeline(stages=[enc, feats, scale, lr]).fit(train), processed.sparkSession, "tip-presence")
    majority = 1.0 if train.agg(F.avg("label")).first()[0] >= 0.5 else 0.0
    pred = model.transform(data)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    aucs = {s: evaluator.evaluate(pred.where(F.col("split") == s)) for s in ("train", "test")}
    auc_col = F.when(F.col("split") == "train", F.lit(aucs["train"])).otherwise(F.lit(aucs["test"]))
    return pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("label").alias("tipped_share"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.lit(majority) == F.col("label")).cast("double")).alias("baseline_accuracy"),
    ).withColumn("auc", auc_col).withColumn("left_out", left_out)


WEEK_HOURS = 168


def hourly_zone_counts(processed: DataFrame) -> DataFrame:
    """Pickups per zone and clock hour (``hour_start``)."""
    return (
        processed.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", F.date_trunc("hour", F.col(PICKUP)).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("pickups"))
    )


def _week_index(ts: Column, origin: Column) -> Column:
    secs = F.unix_timestamp(ts) - F.unix_timestamp(origin)
    return F.floor(secs / F.lit(WEEK_HOURS * 3600)).cast("int")


def seasonal_forecast(counts: DataFrame, origin, weeks: int = 4) -> DataFrame:
    """Forecast the week starting at ``origin`` as, for each zone and hour of the
    week, the mean count at that hour over the ``weeks`` weeks before it.

    Hours without pickups count as zero; only pairs with a non-zero forecast
    are returned (``PULocationID, hour_start, predicted_pickups``).
    """
    o = F.lit(origin).cast("timestamp_ntz")
    wk = _week_index(F.col("hour_start"), o)
    how = F.pmod(F.floor((F.unix_timestamp("hour_start") - F.unix_timestamp(o)) / 3600), F.lit(WEEK_HOURS)).cast("int")
    past = counts.where((wk >= -weeks) & (wk < 0)).withColumn("how", how)
    return past.groupBy("PULocationID", "how").agg((F.sum("pickups") / F.lit(float(weeks))).alias("predicted_pickups")).select(
        "PULocationID",
        (o + F.make_dt_interval(F.lit(0), F.col("how"))).alias("hour_start"),
        "predicted_pickups",
    )


def _first_day_after(counts: DataFrame, year: int):
    """Midnight after the last day of ``year`` with pickups in the data."""
    import datetime as dt

    last = counts.where(F.year("hour_start") == year).agg(F.max("hour_start")).first()[0]
    return None if last is None else dt.datetime(last.year, last.month, last.day) + dt.timedelta(days=1)


def zone_demand_forecast(processed: DataFrame, year: int = 2025, weeks: int = 4) -> DataFrame:
    """Hourly pickups per zone for the week after the data, from the same hours
    of the previous ``weeks`` weeks.

    The week starts on the day after the last one observed.  The method is
    checked on the last seven days of the data: that week is
    forecast from the weeks before it and compared with what happened.  The
    result holds the next week's forecast rows (``kind = 'forecast'``) and
    one summary row per method for the held-out week (``kind = 'holdout_mae'``:
    mean absolute error over zone-hours with pickups in either, for the
    seasonal mean and for repeating the previous week).
    """
    import datetime as dt

    counts = hourly_zone_counts(processed).checkpoint()
    nxt = _first_day_after(counts, year)
    spark = processed.sparkSession
    if nxt is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    held = nxt - dt.timedelta(days=7)
    forecast = seasonal_forecast(counts, nxt, weeks)
    actual = counts.where((F.col("hour_start") >= F.lit(held)) & (F.col("hour_start") < F.lit(nxt)))
    keys = ["PULocationID", "hour_start"]

    seasonal = seasonal_forecast(counts, held, weeks)
    naive = seasonal_forecast(counts, held, 1)
    rows = []
    for method, pred in (("seasonal_mean", seasonal), ("previous_week", naive)):
        j = actual.join(pred, keys, "full_outer").select(
            F.abs(F.coalesce("pickups", F.lit(0)) - F.coalesce("predicted_pickups", F.lit(0.0))).alias("e")
        )
        rows.append(j.agg(F.avg("e").alias("v")).select(F.lit("holdout_mae").alias("kind"), F.lit(method).alias("method"),
                                                       F.lit(None).cast("int").alias("PULocationID"),
                                                       F.lit(None).cast("timestamp_ntz").alias("hour_start"),
                                                       F.col("v").alias("value")))
    out = forecast.select(F.lit("forecast").alias("kind"), F.lit("seasonal_mean").alias("method"), "PULocationID",
                          "hour_start", F.col("predicted_pickups").alias("value"))
    for r in rows:
        out = out.unionByName(r)
    return out


FORECAST_SCHEMA = "kind string, method string, PULocationID int, hour_start timestamp_ntz, value double"
