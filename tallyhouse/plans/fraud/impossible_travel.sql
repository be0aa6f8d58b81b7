WITH legs AS (
    SELECT transaction_id, lag(transaction_id) OVER journey AS previous_id, user_id,
           radians(latitude) AS lat, lag(radians(latitude)) OVER journey AS previous_lat,
           radians(longitude - lag(longitude) OVER journey) AS lng_change,
           (epoch_us(transaction_time) - epoch_us(lag(transaction_time) OVER journey)) / 1e6 AS elapsed_seconds
    FROM stored_transactions
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    WINDOW journey AS (PARTITION BY user_id ORDER BY transaction_time, transaction_id)
)
SELECT transaction_id, previous_id, user_id,
       6371 * acos(greatest(-1, least(1,
           sin(lat) * sin(previous_lat) + cos(lat) * cos(previous_lat) * cos(lng_change)))) AS distance_km,
       elapsed_seconds
FROM legs
WHERE previous_id IS NOT NULL AND distance_km > 500 AND distance_km > 900 * elapsed_seconds / 3600
