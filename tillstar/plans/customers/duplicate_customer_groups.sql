WITH RECURSIVE accounts AS (
    SELECT * FROM customer_updates WHERE customer_id IS NOT NULL AND change_type = 'upsert'
), uses AS (
    SELECT * FROM (
        SELECT customer_id, 'email' AS kind,
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value
        FROM accounts
        UNION
        SELECT customer_id, 'card', card_no FROM accounts
    )
    WHERE value <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM uses a JOIN uses b USING (kind, value)
), reach (customer_id, member) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
