-- Orders refunded by more than was invoiced.
SELECT order_id, 'assert_refund_within_invoice' AS audit_name,
       coalesce(sum(amount) FILTER (entry_type = 'invoice'), 0)::DECIMAL(28, 2) AS invoiced,
       coalesce(-sum(amount) FILTER (entry_type = 'refund'), 0)::DECIMAL(28, 2) AS refunded,
       count(*) FILTER (entry_type = 'refund') AS refund_count
FROM ledger_entries
WHERE order_id IS NOT NULL
GROUP BY 1
HAVING refunded > invoiced
