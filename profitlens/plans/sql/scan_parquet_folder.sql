SELECT * FROM part_catalog
