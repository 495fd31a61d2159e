WITH {{feed}},
written AS (
    SELECT line_id, 'winner' AS side, COLUMNS('^w_(.*)') AS 'n_\1' FROM feed
    UNION ALL
    SELECT line_id, 'loser', COLUMNS('^l_') FROM feed
),
counts AS (
    SELECT line_id, side, list_count([*COLUMNS('^n_')]) AS filled,
           CASE WHEN {{integer COLUMNS('^n_')}} >= 0 THEN try_cast(COLUMNS('^n_') AS BIGINT) END
    FROM written
)
SELECT line_id, side, 'not_a_count' AS violation FROM counts WHERE list_count([*COLUMNS('^n_')]) < filled
UNION ALL SELECT line_id, side, 'first_in' FROM counts WHERE n_1stin > n_svpt
UNION ALL SELECT line_id, side, 'first_won' FROM counts WHERE n_1stwon > n_1stin
UNION ALL SELECT line_id, side, 'second_won' FROM counts WHERE n_2ndwon + n_df > n_svpt - n_1stin
UNION ALL SELECT line_id, side, 'aces' FROM counts WHERE n_ace > n_1stwon + n_2ndwon
UNION ALL SELECT line_id, side, 'break_points' FROM counts WHERE n_bpsaved > n_bpfaced
