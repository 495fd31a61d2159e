WITH {{results}},
counted AS (
    SELECT * FROM (SELECT source_id, day, won, {{integer COLUMNS('^[wl]_')}}::BIGINT FROM sides)
    WHERE COLUMNS('^[wl]_') >= 0
)
SELECT source_id, year(day)::INT AS season, count(*) AS match_count,
       sum(if(won, w_ace, l_ace)) / nullif(sum(if(won, w_svpt, l_svpt)), 0) AS ace_rate,
       sum(if(won, w_df, l_df)) / nullif(sum(if(won, w_svpt, l_svpt)), 0) AS df_rate,
       sum(if(won, w_1stin, l_1stin)) / nullif(sum(if(won, w_svpt, l_svpt)), 0) AS first_in_rate,
       sum(if(won, w_1stwon + w_2ndwon, l_1stwon + l_2ndwon))
           / nullif(sum(if(won, w_svpt, l_svpt)), 0) AS serve_won_rate,
       sum(if(won, w_bpsaved, l_bpsaved)) / nullif(sum(if(won, w_bpfaced, l_bpfaced)), 0) AS bp_saved_rate,
       sum(if(won, l_svpt - l_1stwon - l_2ndwon, w_svpt - w_1stwon - w_2ndwon))
           / nullif(sum(if(won, l_svpt, w_svpt)), 0) AS return_won_rate
FROM counted GROUP BY source_id, season
