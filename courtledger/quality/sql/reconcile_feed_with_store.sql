WITH {{feed}},
sides AS (
    SELECT tourney_id, winner_name, loser_name, score, place, true AS in_feed FROM feed
    UNION ALL
    SELECT tourney_id, winner_name, loser_name, score, id, false FROM stored_matches
)
SELECT tourney_id, winner_name, loser_name,
       count(*) FILTER (in_feed) AS feed_rows, count(*) FILTER (NOT in_feed) AS stored_rows,
       first(score ORDER BY place) FILTER (in_feed) AS feed_score,
       first(score ORDER BY place) FILTER (NOT in_feed) AS stored_score,
       CASE WHEN stored_rows = 0 THEN 'feed_only' WHEN feed_rows = 0 THEN 'store_only'
            WHEN feed_score IS NOT DISTINCT FROM stored_score THEN 'same' ELSE 'score_differs' END AS status
FROM sides WHERE tourney_id IS NOT NULL AND winner_name IS NOT NULL AND loser_name IS NOT NULL
GROUP BY tourney_id, winner_name, loser_name
