-- Each daily feed row with its Tokyo date and the reason to reject it, if there is one.
SELECT *,
       CASE WHEN date NOT BETWEEN DATE '2023-06-28' AND DATE '2025-06-27' THEN 'out_of_range'
            ELSE price_fault END AS reason
FROM (
    SELECT *,
           (make_timestamp(epoch_us(ts)) + INTERVAL 9 HOUR)::DATE AS date,
           (make_timestamp(epoch_us(fetched_at)) + INTERVAL 9 HOUR)::DATE AS run_date,
           CASE WHEN (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close))
                     IS NOT TRUE THEN 'missing_price'
                WHEN close <= 0 THEN 'bad_close'
                WHEN open <= 0 THEN 'bad_open' END AS price_fault
    FROM daily_feed
)
