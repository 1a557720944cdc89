WITH RECURSIVE rooted (account_id, root_id, n_hops) AS (
    SELECT account_id, account_id, 0::BIGINT
    FROM accounts
    WHERE referred_by IS NULL OR referred_by NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT invited.account_id, root_id, n_hops + 1
    FROM rooted
    JOIN accounts invited ON invited.referred_by = rooted.account_id
)
SELECT account_id, root_id, n_hops, root_id IS NULL AS is_looped
FROM accounts
LEFT JOIN rooted USING (account_id)
