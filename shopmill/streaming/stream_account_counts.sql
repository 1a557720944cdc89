WITH deciding AS (
    SELECT * FROM account_updates
    WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_ts DESC, update_id DESC) = 1
), live AS (
    SELECT country, segment FROM deciding WHERE op <> 'delete'
    UNION ALL
    SELECT country, segment FROM accounts ANTI JOIN deciding USING (account_id)
)
SELECT country, segment, count(*) AS n_accounts FROM live GROUP BY country, segment
