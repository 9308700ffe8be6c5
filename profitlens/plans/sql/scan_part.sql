SELECT p_partkey, p_name FROM part_catalog
