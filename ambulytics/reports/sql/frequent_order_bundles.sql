WITH RECURSIVE placed AS (
    SELECT DISTINCT protocol_name, pat_enc_csn_id, order_description AS item,
           count(DISTINCT pat_enc_csn_id) OVER (PARTITION BY protocol_name) AS total
    FROM order_activations
    WHERE protocol_name IS NOT NULL AND pat_enc_csn_id IS NOT NULL AND item IS NOT NULL
), common AS (
    FROM placed QUALIFY count(*) OVER (PARTITION BY protocol_name, item) >= greatest(3, total / 20)
), subsets AS (
    SELECT protocol_name, pat_enc_csn_id, total, [item] AS bundle FROM common
    UNION ALL
    SELECT protocol_name, pat_enc_csn_id, s.total, list_append(bundle, item)
    FROM subsets s JOIN common USING (protocol_name, pat_enc_csn_id)
    WHERE item > bundle[-1] AND len(bundle) < 5
)
SELECT protocol_name, bundle, len(bundle)::INT AS bundle_size, count(*) AS baskets,
       baskets / total AS support
FROM subsets WHERE len(bundle) > 1
GROUP BY protocol_name, bundle, total HAVING baskets >= 3 AND baskets * 20 >= total
