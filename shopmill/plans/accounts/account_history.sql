WITH versions AS (
    SELECT account_id, NULL::TIMESTAMP AS since, true AS is_live, country, segment FROM accounts
    UNION ALL
    SELECT account_id, changed_ts, op <> 'delete', country, segment
    FROM account_updates
    WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_ts ORDER BY update_id DESC) = 1
), turning_points AS (
    SELECT * FROM versions
    WINDOW own AS (PARTITION BY account_id ORDER BY since NULLS FIRST)
    QUALIFY is_live IS DISTINCT FROM lag(is_live) OVER own
         OR country IS DISTINCT FROM lag(country) OVER own
         OR segment IS DISTINCT FROM lag(segment) OVER own
)
SELECT account_id, since AS valid_from,
       lead(since) OVER (PARTITION BY account_id ORDER BY since NULLS FIRST) AS valid_to,
       country, segment
FROM turning_points
QUALIFY is_live
