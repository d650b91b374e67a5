-- uses: series, daily_feed_clean
SELECT *, 'stored' AS origin FROM series
UNION ALL
SELECT fetched.* EXCLUDE (seq),
       if(EXISTS (FROM daily_history WHERE ticker = fetched.ticker AND date = fetched.date),
          'healed', 'added')
FROM daily_feed_clean AS fetched ANTI JOIN series USING (ticker, date)
