WITH judged AS (
    SELECT *, ht IS NOT NULL AND {{integer ht}} IS NULL AS bad,
           name IS NOT NULL AND ioc IS NOT NULL AND row_id = min(row_id) OVER (PARTITION BY batch_id, name, ioc)
               AND NOT EXISTS (FROM stored_players s WHERE s.name = o.name AND s.ioc = o.ioc) AS is_new
    FROM offered_players o
)
SELECT batch_id, count(DISTINCT [name, hand, ht, ioc]) AS offered, count(*) FILTER (is_new AND bad) AS bad_rows,
       min(row_id) FILTER (is_new AND bad) AS first_bad_row_id, bad_rows = 0 AS accepted,
       if(accepted, count(*) FILTER (is_new), 0) AS inserted, offered - inserted AS ignored
FROM judged GROUP BY batch_id
