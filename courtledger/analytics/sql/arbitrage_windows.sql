WITH {{quotes}},
standing AS (
    SELECT *, least(starts_at, lead(quoted_at) OVER (PARTITION BY market, bookmaker ORDER BY quoted_at)) AS ends_at
    FROM (FROM quotes QUALIFY quote_id = max(quote_id) OVER (PARTITION BY market, bookmaker, quoted_at))
),
best AS (
    SELECT m.market, moment, max(first_price) AS first_best, max(second_price) AS second_best,
           1 / first_best + 1 / second_best AS cost, coalesce(cost < 0.99, false) AS is_open
    FROM (SELECT DISTINCT market, unnest([quoted_at, ends_at]) AS moment FROM standing) m
    LEFT JOIN standing s ON s.market = m.market AND quoted_at <= moment AND moment < ends_at
    GROUP BY m.market, moment
),
periods AS (
    SELECT *, lead(moment) OVER so_far AS ends_at, count_if(NOT is_open) OVER so_far AS period FROM best
    WINDOW so_far AS (PARTITION BY market ORDER BY moment)
)
SELECT market.*, * EXCLUDE (market) FROM (
    SELECT market, min(moment) AS opens_at, max(ends_at) AS closes_at, arg_min(first_best, moment) AS first_price,
           arg_min(second_best, moment) AS second_price, min(cost) AS lowest_cost
    FROM periods WHERE is_open GROUP BY market, period
)
