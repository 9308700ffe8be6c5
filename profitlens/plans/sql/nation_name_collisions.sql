SELECT upper(regexp_replace(n_name, '^\s+|\s+$', '', 'g')) AS folded_name,
       list_sort(list(DISTINCT n_nationkey)) AS nation_keys,
       list_sort(list(DISTINCT n_name)) AS exact_names
FROM nation_codes
GROUP BY 1
HAVING count(DISTINCT n_nationkey) >= 2
