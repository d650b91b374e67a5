-- uses: intraday_feed_clean, indicator_table
SELECT bar.ticker, datetime, bar.close, levels.date AS level_date, levels.close AS previous_close,
       ma25, bb_upper, bb_lower, atr14, week52_high,
       if(atr14 > 0, (bar.close - levels.close) / atr14, NULL) AS move_in_atr,
       CASE WHEN bb_upper IS NULL THEN NULL WHEN bar.close > bb_upper THEN 'above'
            WHEN bar.close < bb_lower THEN 'below' ELSE 'inside' END AS band_side
FROM intraday_feed_clean AS bar
ASOF LEFT JOIN indicator_table AS levels
    ON levels.ticker = bar.ticker AND datetime::DATE > levels.date
