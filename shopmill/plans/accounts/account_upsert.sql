WITH deciding AS (
    SELECT * FROM account_updates
    WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_ts DESC, update_id DESC) = 1
)
SELECT account_id, email, country, segment, changed_ts FROM deciding WHERE op <> 'delete'
UNION ALL
SELECT account_id, email, country, segment, NULL FROM accounts ANTI JOIN deciding USING (account_id)
