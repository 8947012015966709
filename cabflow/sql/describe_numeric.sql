-- needs: measure_stats
SELECT * FROM (
PIVOT (SELECT stat AS summary, measure, value FROM measure_stats)
ON measure IN ('passenger_count', 'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
               'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'Airport_fee', 'cbd_congestion_fee')
USING first(value)
)
