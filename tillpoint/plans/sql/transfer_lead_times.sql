WITH lines AS (
    SELECT dispatch_shop_id, receive_shop_id, dispatched_at, received_at,
           (epoch_us(received_at) - epoch_us(dispatched_at)) / 3600000000.0 AS hours
    FROM (SELECT DISTINCT str_item_id, dispatch_shop_id, receive_shop_id FROM stock_moves) JOIN transfer_times USING (str_item_id)
)
SELECT dispatch_shop_id, receive_shop_id, count(*) FILTER (WHERE hours >= 0) AS timed_lines,
       count(*) FILTER (WHERE dispatched_at IS NOT NULL AND received_at IS NULL) AS under_way,
       count(*) FILTER (WHERE hours < 0) AS clock_errors, CAST(avg(hours) FILTER (WHERE hours >= 0) AS DOUBLE) AS avg_hours,
       quantile_disc(hours, 0.5) FILTER (WHERE hours >= 0) AS median_hours,
       quantile_disc(hours, 0.9) FILTER (WHERE hours >= 0) AS p90_hours, max(hours) FILTER (WHERE hours >= 0) AS max_hours
FROM lines GROUP BY ALL
