-- uses: timed_revisions
SELECT timed_revisions.*
FROM timed_revisions JOIN intraday_feed USING (seq)
WHERE timed_revisions.close > 0
