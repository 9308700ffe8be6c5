SELECT count(*) AS row_count, CAST(1 AS BIGINT) AS data_files, 0 AS partition_columns FROM ({report}) AS r
