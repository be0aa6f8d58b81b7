WITH RECURSIVE busy AS (
    SELECT lat_rounded AS lat, lng_rounded AS lng, num_transactions, total_amount
    FROM ${geographic_distribution}
    QUALIFY num_transactions * count(*) OVER () >= sum(num_transactions) OVER ()
),
reach(lat, lng, origin) AS (
    SELECT lat, lng, [lat, lng] FROM busy
    UNION
    SELECT busy.lat, busy.lng, origin
    FROM reach JOIN busy ON busy.lat BETWEEN reach.lat - 0.1 AND reach.lat + 0.1
                        AND busy.lng BETWEEN reach.lng - 0.1 AND reach.lng + 0.1
)
SELECT anchor[1] AS anchor_lat, anchor[2] AS anchor_lng, count(*) AS cells,
       sum(num_transactions)::BIGINT AS num_transactions, sum(total_amount)::DECIMAL(29, 4) AS total_amount
FROM busy JOIN (SELECT lat, lng, min(origin) AS anchor FROM reach GROUP BY ALL) USING (lat, lng)
GROUP BY ALL
