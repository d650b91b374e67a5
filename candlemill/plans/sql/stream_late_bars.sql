-- uses: judged_feed
WITH valid AS (
    SELECT ticker, date, delivery_id FROM judged_feed WHERE price_fault IS NULL
), arrivals AS (
    SELECT ticker, date, min(delivery_id) AS delivery_id FROM valid GROUP BY ticker, date
), deliveries AS (
    SELECT ticker, delivery_id, max(date) AS newest FROM valid GROUP BY ticker, delivery_id
)
SELECT arrivals.ticker, date, arrivals.delivery_id,
       max(newest) AS newest_known_date, (max(newest) - date)::INT AS days_late
FROM arrivals
JOIN deliveries
    ON deliveries.ticker = arrivals.ticker AND deliveries.delivery_id < arrivals.delivery_id
GROUP BY arrivals.ticker, date, arrivals.delivery_id
HAVING max(newest) > date
