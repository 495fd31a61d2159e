WITH {{feed}}, {{appearances}}
SELECT row_number() OVER (ORDER BY tour_no, lost, line_id) AS place, line_id, NOT lost AS won, name, hand, ht, ioc
FROM appearances
