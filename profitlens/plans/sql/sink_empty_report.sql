SELECT * FROM ({report}) AS r WHERE false
