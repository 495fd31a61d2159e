WITH {{results}},
counts AS (
    SELECT source_id, {{integer if(won, w_ace, l_ace)}} AS ace, {{integer if(won, w_df, l_df)}} AS df,
           {{integer if(won, w_svpt, l_svpt)}} AS svpt, {{integer if(won, w_1stin, l_1stin)}} AS first_in,
           {{integer if(won, w_1stwon, l_1stwon)}} AS first_won
    FROM sides
)
SELECT source_id, sum(ace) / sum(svpt) AS ace_rate, sum(df) / sum(svpt) AS df_rate,
       sum(first_in) / sum(svpt) AS first_in_rate, sum(first_won) / sum(first_in) AS first_won_rate
FROM counts WHERE COLUMNS(* EXCLUDE (source_id)) >= 0
GROUP BY source_id HAVING sum(svpt) >= 500 AND sum(first_in) > 0
