SELECT n_nationkey, n_name,
       row_number() OVER (PARTITION BY n_nationkey ORDER BY c_acctbal DESC, c_custkey)::INTEGER
           AS balance_rank,
       c_custkey, c_name, c_acctbal
FROM customer
JOIN nation ON c_nationkey = n_nationkey
WHERE NOT isnan(c_acctbal)
QUALIFY balance_rank <= 3
