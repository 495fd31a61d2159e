WITH {{results}}, {{quotes}},
settled AS (
    SELECT market, bookmaker, year(day)::INT AS season, quoted_at, quote_id, 1 / price_a + 1 / price_b AS book,
           if(player_a = winner_id, price_a, price_b) AS won, if(player_a = winner_id, price_b, price_a) AS lost
    FROM quotes JOIN results USING (tour, tourney_id, match_num)
    WHERE first_id = least(winner_id, loser_id) AND second_id = greatest(winner_id, loser_id)
),
closing AS (
    SELECT *, first(-ln(1 / won / book)) OVER line AS opening_loss FROM settled
    WINDOW line AS (PARTITION BY market, bookmaker ORDER BY quoted_at, quote_id)
    QUALIFY lead(quote_id) OVER line IS NULL
)
SELECT bookmaker, season, count(*) AS markets, avg(book) AS mean_book, avg(opening_loss) AS opening_log_loss,
       avg(-ln(1 / won / book)) AS closing_log_loss,
       avg(if(won < lost, won, 0)) FILTER (won <> lost) AS favourite_payback,
       avg(if(won > lost, won, 0)) FILTER (won <> lost) AS outsider_payback
FROM closing GROUP BY ALL
