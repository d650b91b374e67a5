-- uses: judged_feed
SELECT seq, ticker, delivery_id, date, reason, count(*) AS copies, covered
FROM (
    SELECT *, bool_or(reason IS NULL) OVER (PARTITION BY ticker, date) AS covered FROM judged_feed
)
WHERE reason IS NOT NULL
GROUP BY ALL
