WITH canon AS (
    SELECT customer_id, nfc_normalize(lower(regexp_replace(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS canonical_name,
        nfc_normalize(lower(regexp_replace(regexp_replace(customer_email, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS canonical_email
    FROM d_customer
)
SELECT canonical_name, canonical_email, list(DISTINCT customer_id ORDER BY customer_id) AS ids,
    count(DISTINCT customer_id) AS n_ids
FROM canon GROUP BY canonical_name, canonical_email HAVING count(DISTINCT customer_id) >= 2
