WITH keyed AS (
    SELECT account_id, created_ts, lower(trim(email, ' ')) AS email_key FROM accounts
)
SELECT account_id, email_key,
       count(*) OVER (PARTITION BY email_key) AS group_size,
       first_value(account_id) OVER (PARTITION BY email_key ORDER BY created_ts, account_id)
           AS keeper_id
FROM keyed
WHERE email_key <> ''
QUALIFY group_size > 1
