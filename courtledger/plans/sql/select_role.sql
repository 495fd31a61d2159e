WITH {{feed}}, {{appearances}}
SELECT line_id, name, hand, ht, ioc FROM appearances WHERE NOT lost
