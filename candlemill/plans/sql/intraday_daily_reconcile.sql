-- uses: stream_session_bars, history_merge
SELECT ticker, date,
       s.high AS bars_high, s.low AS bars_low, s.close AS bars_close, s.volume AS bars_volume,
       d.high AS daily_high, d.low AS daily_low, d.close AS daily_close, d.volume AS daily_volume,
       CASE WHEN d.origin IS NULL THEN 'no_daily_bar'
            WHEN s.high > d.high OR s.low < d.low THEN 'outside_range'
            WHEN s.volume > d.volume THEN 'excess_volume'
            ELSE 'consistent' END AS verdict
FROM stream_session_bars AS s LEFT JOIN history_merge AS d USING (ticker, date)
