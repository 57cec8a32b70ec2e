WITH RECURSIVE clipped (exchange_short, n, rounds, remaining) AS (
    SELECT exchange_short, count(*), 0, list(day_change)
    FROM stock
    WHERE isfinite(day_change) AND exchange_short IS NOT NULL
    GROUP BY exchange_short
    UNION ALL
    SELECT exchange_short, n, rounds + 1, within
    FROM (
        SELECT *, list_filter(remaining, lambda x: abs(x - mean) <= 3 * std) AS within
        FROM (
            SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS std FROM clipped
        )
    )
    WHERE std > 0 AND len(within) < len(remaining)
)
SELECT exchange_short, n, len(remaining) AS kept, rounds, list_avg(remaining) AS mean,
    list_stddev_samp(remaining) AS std, list_min(remaining) AS min, list_max(remaining) AS max
FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY exchange_short)
