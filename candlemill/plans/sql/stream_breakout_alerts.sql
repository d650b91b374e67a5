-- uses: timed_revisions, week52_highs
SELECT bar.ticker, datetime::DATE AS date, datetime, close, week52_high,
       levels.date AS level_date, seq, fetched_at
FROM timed_revisions AS bar
ASOF JOIN week52_highs AS levels ON levels.ticker = bar.ticker AND datetime::DATE > levels.date
WHERE week52_high > 0 AND close > week52_high
QUALIFY seq = min(seq) OVER (PARTITION BY bar.ticker, datetime::DATE)
