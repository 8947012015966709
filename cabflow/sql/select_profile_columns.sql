SELECT passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge
FROM legacy_trip_records
