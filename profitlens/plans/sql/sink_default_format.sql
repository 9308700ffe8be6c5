SELECT r.*, 'orc' AS table_format FROM ({report}) AS r
