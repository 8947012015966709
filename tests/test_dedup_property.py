"""Cleaning and deduplication against a brute-force version on random rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from cabflow.functions.rules import AS_CODED, AS_DOCUMENTED
from cabflow.operators.clean import clean
from cabflow.schema import RAW_SCHEMA, ROW_ORDER

BASE = dt.datetime(2025, 3, 1, 8, 0, 0)

row = st.fixed_dictionaries({
    "VendorID": st.sampled_from([1, 2, None]),
    "start": st.integers(0, 3),
    "length": st.sampled_from([-5, 0, 10, 20]),
    "passenger_count": st.sampled_from([None, 0, 1, 2, -1]),
    "trip_distance": st.sampled_from([None, -1.0, 0.0, 1.5, float("nan")]),
    "PULocationID": st.sampled_from([1, 2, None]),
    "DOLocationID": st.sampled_from([1, None]),
    "fare_amount": st.sampled_from([None, -3.0, 0.0, 7.5]),
    "tip_amount": st.floats(0, 5, allow_nan=False),
})


def _materialise(spark, rows):
    recs = []
    for i, r in enumerate(rows):
        p = BASE + dt.timedelta(minutes=r["start"])
        d = p + dt.timedelta(minutes=r["length"])
        rec = {f.name: None for f in RAW_SCHEMA.fields}
        rec.update(VendorID=r["VendorID"], tpep_pickup_datetime=p, tpep_dropoff_datetime=d,
                   passenger_count=r["passenger_count"], trip_distance=r["trip_distance"],
                   PULocationID=r["PULocationID"], DOLocationID=r["DOLocationID"],
                   fare_amount=r["fare_amount"], tip_amount=r["tip_amount"], source_file="random.parquet")
        recs.append(tuple([rec[f.name] for f in RAW_SCHEMA.fields] + [i]))
    schema = ST.StructType(RAW_SCHEMA.fields + [ST.StructField("i", ST.LongType())])
    df = spark.createDataFrame(recs, schema)
    order = F.struct(F.lit(0).alias("part"), F.lit("f").alias("file"), F.col("i").alias("row"))
    return df.withColumn(ROW_ORDER, order).drop("i"), recs


def _gt(a, b):
    # Spark orders NaN above every number.
    if a is None or b is None:
        return None
    if a != a:
        return b == b or False
    if b != b:
        return False
    return a > b


def _brute(recs, rules):
    names = [f.name for f in RAW_SCHEMA.fields]
    idx = {n: i for i, n in enumerate(names)}
    out, seen = [], set()
    for r in recs:
        dist, fare, n = r[idx["trip_distance"]], r[idx["fare_amount"]], r[idx["passenger_count"]]
        p, d = r[idx["tpep_pickup_datetime"]], r[idx["tpep_dropoff_datetime"]]
        if rules is AS_CODED:
            ok = _gt(dist, 0.0) and _gt(fare, 0.0) and d > p and n is not None and n != 0
            key = tuple(r[idx[k]] for k in AS_CODED.key)
        else:
            ok = _gt(dist, 0.0) and (fare is not None and (fare != fare or fare >= 0)) and d >= p and n != 0
            key = tuple(r[idx[k]] for k in AS_DOCUMENTED.key)
        if ok and key not in seen:
            seen.add(key)
            out.append(r[-1])
    return sorted(out)


@settings(max_examples=25, deadline=None)
@given(st.lists(row, min_size=0, max_size=40))
def test_first_valid_row_per_key(spark, rows):
    df, recs = _materialise(spark, rows)
    for rules in (AS_CODED, AS_DOCUMENTED):
        got = sorted(r.row for r in clean(df, rules).select(F.col(ROW_ORDER + ".row").alias("row")).collect())
        assert got == _brute(recs, rules)
