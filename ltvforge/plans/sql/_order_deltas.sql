deltas AS (
    SELECT seq, customer, key AS order_id, week_id, is_new, amount,
        CAST(CASE WHEN is_new THEN amount
             ELSE amount - coalesce(lag(amount) OVER (PARTITION BY customer, key ORDER BY {order_by}), 0) END
             AS DECIMAL(18,2)) AS delta
    FROM {order_source} WHERE type = 'ORDER'
),
kept_deltas AS (SELECT * FROM deltas WHERE is_new OR delta <> 0)
