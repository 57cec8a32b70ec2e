WITH RECURSIVE changes AS {{_daily_changes}},
series AS (
    SELECT ticker, list(coalesce(day_change, 0) ORDER BY day_key) AS moves
    FROM (SELECT DISTINCT ticker FROM changes)
    JOIN (SELECT DISTINCT day_key FROM changes) ON true
    LEFT JOIN changes USING (ticker, day_key)
    GROUP BY ticker
    HAVING count(day_change) >= 20 AND list_min(moves) < list_max(moves)
),
centred AS (
    SELECT ticker, list_transform(moves, lambda x: x - list_avg(moves)) AS moves FROM series
),
links AS (
    SELECT here.ticker AS here, there.ticker AS there
    FROM centred AS here
    JOIN centred AS there ON list_cosine_similarity(here.moves, there.moves) >= 0.9
),
reached (ticker, other) AS (
    SELECT ticker, ticker FROM series
    UNION
    SELECT ticker, there FROM reached JOIN links ON here = other
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reached GROUP BY ticker
