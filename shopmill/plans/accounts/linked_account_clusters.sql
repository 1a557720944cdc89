WITH RECURSIVE used AS (
    SELECT DISTINCT account_id, device_id
    FROM activity_log
    WHERE account_id IS NOT NULL AND device_id IS NOT NULL
), reachable (account_id, smaller_id) AS (
    SELECT account_id, account_id FROM used
    UNION
    SELECT there.account_id, smaller_id
    FROM reachable
    JOIN used here USING (account_id)
    JOIN used there ON here.device_id = there.device_id AND there.account_id > smaller_id
), members AS (
    SELECT account_id, min(smaller_id) AS cluster_id FROM reachable GROUP BY account_id
), clusters AS (
    SELECT cluster_id, count(DISTINCT account_id) AS n_accounts,
           count(DISTINCT device_id) AS n_devices
    FROM members
    JOIN used USING (account_id)
    GROUP BY cluster_id
)
SELECT account_id, cluster_id, n_accounts, n_devices FROM members JOIN clusters USING (cluster_id)
