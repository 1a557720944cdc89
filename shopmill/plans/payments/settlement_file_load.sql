WITH split AS (
    SELECT row_id, list_transform(string_split(raw_line, '|'), lambda field: trim(field, ' ')) AS f
    FROM settlement_lines
), checked AS (
    SELECT *,
           CASE WHEN len(f) <> 5 THEN 'bad_shape'
                WHEN f[3] = 'settled_on' THEN 'header'
                WHEN f[1] = '' OR f[2] = '' THEN 'bad_ref'
                WHEN NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  OR try_cast(f[3] AS DATE) IS NULL OR f[3] < '1900' THEN 'bad_date'
                WHEN NOT regexp_full_match(f[4], '-?[0-9]{1,12}\.[0-9]{2}') THEN 'bad_amount'
           END AS fault
    FROM split
)
SELECT row_id,
       CASE WHEN row_id = max(row_id) OVER (PARTITION BY f[1]) THEN 'loaded'
            ELSE 'superseded' END AS outcome,
       f[1] AS txn_ref, f[2] AS payment_ref,
       try_cast(f[3] AS DATE) AS settled_on, try_cast(f[4] AS DECIMAL(14, 2)) AS amount
FROM checked
WHERE fault IS NULL
UNION ALL
SELECT row_id, fault, NULL, NULL, NULL, NULL FROM checked WHERE fault IS NOT NULL
