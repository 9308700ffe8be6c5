SELECT n_nationkey, n_name FROM nation_codes
