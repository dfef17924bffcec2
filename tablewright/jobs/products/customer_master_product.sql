-- Every two customers that share a run of three characters are compared, and links are followed to their ends.
WITH RECURSIVE customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), texts AS (
    SELECT customer_id, field,
           regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[^a-z0-9\x{80}-\x{10FFFF}]', '', 'g') AS simple
    FROM (UNPIVOT (SELECT customer_id, customer_name, email FROM customers) ON customer_name, email
          INTO NAME field VALUE text)
), pieces AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, field) AS size
    FROM (SELECT DISTINCT customer_id, field, substr(simple, start, 3) AS piece
          FROM (SELECT *, unnest(range(1, length(simple) - 1)) AS start FROM texts)
          WHERE field != 'email' OR simple != 'noneunknownexample')
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM pieces a JOIN pieces b USING (field, piece)
    GROUP BY one, other, field, a.size, b.size HAVING 4 * count(*) >= 3 * (a.size + b.size - count(*))
), reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM customers
    UNION SELECT customer_id, other FROM reached JOIN links ON one = member
), members AS (SELECT customer_id, min(member) AS business_id FROM reached GROUP BY 1)
SELECT customer_id, business_id, count(*) OVER business AS member_count,
       count(DISTINCT customer_tier) OVER business > 1 AS tier_conflict,
       coalesce(sum(revenue) OVER business, 0)::DECIMAL(38, 2) AS business_revenue
FROM members JOIN customers USING (customer_id)
LEFT JOIN (SELECT customer_id, sum(amount) AS revenue FROM cur_orders GROUP BY 1) USING (customer_id)
WINDOW business AS (PARTITION BY business_id)
