SELECT * FROM ({report}) AS r WHERE total_profit < 0
