-- The five statistics of the twelve measures, one row per (statistic, measure), unrounded.
SELECT stat, measure, value FROM (
  UNPIVOT (SELECT
      CAST(count(passenger_count) AS DOUBLE) AS "count|passenger_count", avg(passenger_count) AS "mean|passenger_count",
      stddev_samp(passenger_count) AS "stddev|passenger_count", CAST(min(passenger_count) AS DOUBLE) AS "min|passenger_count",
      CAST(max(passenger_count) AS DOUBLE) AS "max|passenger_count",
      CAST(count(trip_distance) AS DOUBLE) AS "count|trip_distance", avg(trip_distance) AS "mean|trip_distance",
      stddev_samp(trip_distance) AS "stddev|trip_distance", min(trip_distance) AS "min|trip_distance", max(trip_distance) AS "max|trip_distance",
      CAST(count(fare_amount) AS DOUBLE) AS "count|fare_amount", avg(fare_amount) AS "mean|fare_amount",
      stddev_samp(fare_amount) AS "stddev|fare_amount", min(fare_amount) AS "min|fare_amount", max(fare_amount) AS "max|fare_amount",
      CAST(count(extra) AS DOUBLE) AS "count|extra", avg(extra) AS "mean|extra",
      stddev_samp(extra) AS "stddev|extra", min(extra) AS "min|extra", max(extra) AS "max|extra",
      CAST(count(mta_tax) AS DOUBLE) AS "count|mta_tax", avg(mta_tax) AS "mean|mta_tax",
      stddev_samp(mta_tax) AS "stddev|mta_tax", min(mta_tax) AS "min|mta_tax", max(mta_tax) AS "max|mta_tax",
      CAST(count(tip_amount) AS DOUBLE) AS "count|tip_amount", avg(tip_amount) AS "mean|tip_amount",
      stddev_samp(tip_amount) AS "stddev|tip_amount", min(tip_amount) AS "min|tip_amount", max(tip_amount) AS "max|tip_amount",
      CAST(count(tolls_amount) AS DOUBLE) AS "count|tolls_amount", avg(tolls_amount) AS "mean|tolls_amount",
      stddev_samp(tolls_amount) AS "stddev|tolls_amount", min(tolls_amount) AS "min|tolls_amount", max(tolls_amount) AS "max|tolls_amount",
      CAST(count(improvement_surcharge) AS DOUBLE) AS "count|improvement_surcharge", avg(improvement_surcharge) AS "mean|improvement_surcharge",
      stddev_samp(improvement_surcharge) AS "stddev|improvement_surcharge", min(improvement_surcharge) AS "min|improvement_surcharge",
      max(improvement_surcharge) AS "max|improvement_surcharge",
      CAST(count(total_amount) AS DOUBLE) AS "count|total_amount", avg(total_amount) AS "mean|total_amount",
      stddev_samp(total_amount) AS "stddev|total_amount", min(total_amount) AS "min|total_amount", max(total_amount) AS "max|total_amount",
      CAST(count(congestion_surcharge) AS DOUBLE) AS "count|congestion_surcharge", avg(congestion_surcharge) AS "mean|congestion_surcharge",
      stddev_samp(congestion_surcharge) AS "stddev|congestion_surcharge", min(congestion_surcharge) AS "min|congestion_surcharge",
      max(congestion_surcharge) AS "max|congestion_surcharge",
      CAST(count(Airport_fee) AS DOUBLE) AS "count|Airport_fee", avg(Airport_fee) AS "mean|Airport_fee",
      stddev_samp(Airport_fee) AS "stddev|Airport_fee", min(Airport_fee) AS "min|Airport_fee", max(Airport_fee) AS "max|Airport_fee",
      CAST(count(cbd_congestion_fee) AS DOUBLE) AS "count|cbd_congestion_fee", avg(cbd_congestion_fee) AS "mean|cbd_congestion_fee",
      stddev_samp(cbd_congestion_fee) AS "stddev|cbd_congestion_fee", min(cbd_congestion_fee) AS "min|cbd_congestion_fee",
      max(cbd_congestion_fee) AS "max|cbd_congestion_fee"
    FROM trip_records)
  ON COLUMNS(*) INTO NAME cell VALUE value)
CROSS JOIN LATERAL (SELECT split_part(cell, '|', 1) AS stat, split_part(cell, '|', 2) AS measure)
