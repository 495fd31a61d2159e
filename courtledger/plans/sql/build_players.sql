WITH {{feed}}, {{appearances}}
SELECT DISTINCT name, hand, ht, ioc FROM appearances
