-- uses: priced
SELECT ticker, date, close, volume, usual_volume, volume / usual_volume AS volume_ratio
FROM (
    SELECT *, avg(volume) FILTER (volume >= 0) OVER w AS usual_volume,
           last_value(close) OVER w AS previous
    FROM priced
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
WHERE n > 20 AND close > previous AND usual_volume > 0 AND volume >= 2 * usual_volume
