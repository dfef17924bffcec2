-- Order versions and the criteria that they break.
SELECT order_id, updated_at, 'dated_before_update' AS criterion FROM raw_orders WHERE order_date > updated_at
UNION SELECT order_id, updated_at, 'amount_not_negative' FROM raw_orders WHERE amount < 0 AND status <> 'returned'
UNION SELECT order_id, updated_at, 'completed_has_amount' FROM raw_orders WHERE status = 'completed' AND amount IS NULL
