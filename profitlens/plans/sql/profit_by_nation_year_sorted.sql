{report}
ORDER BY n_name, order_year DESC NULLS LAST, s_nationkey
