SELECT ps_partkey, ps_suppkey, ps_supplycost FROM part_offers
