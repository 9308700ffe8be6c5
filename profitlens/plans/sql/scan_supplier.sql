SELECT s_suppkey, s_nationkey FROM suppliers
