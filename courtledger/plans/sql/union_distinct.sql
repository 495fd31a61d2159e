WITH {{feed}}, {{appearances}}
SELECT name, hand, ht, ioc FROM appearances WHERE tour = 'wta'
UNION
SELECT name, hand, ht, ioc FROM appearances WHERE tour = 'atp'
