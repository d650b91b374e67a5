-- uses: timed_revisions
SELECT * EXCLUDE (delivery_id, fetched_at)
FROM timed_revisions
WHERE close > 0
QUALIFY seq = max(seq) OVER (PARTITION BY ticker, datetime)
