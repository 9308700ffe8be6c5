SELECT * FROM nation_codes
