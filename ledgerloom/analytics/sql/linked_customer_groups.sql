-- Each customer's id spreads over shared contacts for as long as it is less than the label it meets.
WITH RECURSIVE contacts AS (
    SELECT customer_id, contact: unnest(['email ' || email, 'phone ' || phone]) FROM stg_customers
),
labels (customer_id, group_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM stg_customers
    UNION ALL
    SELECT customer_id, min(offered)
    FROM (SELECT contact, offered: min(group_id) FROM labels JOIN contacts USING (customer_id) GROUP BY ALL)
    JOIN contacts USING (contact)
    JOIN recurring.labels USING (customer_id)
    WHERE offered < group_id
    GROUP BY customer_id
)
SELECT *, group_size: count(*) OVER (PARTITION BY group_id) FROM labels
