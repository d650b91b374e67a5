-- uses: latest_summary
SELECT ticker, date, close, rsi14, ma25_div_pct,
       CASE WHEN rsi14 >= 70 THEN 'overheated' WHEN rsi14 <= 30 THEN 'oversold'
            ELSE 'neutral' END AS rsi_state,
       CASE WHEN ma25_div_pct >= 5 THEN 'overheated' WHEN ma25_div_pct <= -5 THEN 'oversold'
            ELSE 'neutral' END AS deviation_state
FROM (FROM latest_summary QUALIFY date = max(date) OVER (PARTITION BY ticker))
WHERE rsi_state <> 'neutral' OR deviation_state <> 'neutral'
