-- uses: recent_returns, sector_correlations
WITH RECURSIVE links AS MATERIALIZED (
    SELECT ticker, peer FROM sector_correlations WHERE correlation >= 0.8
), reachable (ticker, member) AS (
    SELECT ticker, ticker FROM recent_returns
    UNION
    SELECT reachable.ticker, peer FROM reachable JOIN links ON links.ticker = member
)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.ticker = reachable.ticker) AS links
FROM reachable
GROUP BY ticker
