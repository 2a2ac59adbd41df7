-- Each set of alike lines is walked in order, with a queue of the charges that still stand.
WITH RECURSIVE lines AS (SELECT DISTINCT * FROM charges),
alike AS MATERIALIZED (
    SELECT tx_id, amount, min(tx_id) OVER together AS kind,
           row_number() OVER (together ORDER BY post_date NULLS LAST, tx_id) AS turn
    FROM lines
    WHERE pat_enc_csn_id IS NOT NULL AND cpt_code IS NOT NULL AND orig_service_date IS NOT NULL
      AND amount <> 0
    WINDOW together AS (PARTITION BY pat_enc_csn_id, rtrim(cpt_code, ' '), orig_service_date, abs(amount))
), walk AS (
    SELECT DISTINCT kind, 0::BIGINT AS turn, NULL::BIGINT AS tx_id, NULL::BIGINT AS canceled,
           []::BIGINT[] AS standing
    FROM alike
    UNION ALL
    SELECT a.kind, a.turn, a.tx_id, if(amount < 0, standing[1], NULL),
           if(amount < 0, standing[2:], list_append(standing, a.tx_id))
    FROM walk w JOIN alike a ON a.kind = w.kind AND a.turn = w.turn + 1
), pairs AS (
    SELECT unnest([tx_id, canceled]) AS tx_id, unnest([canceled, tx_id]) AS partner_tx_id
    FROM walk WHERE canceled IS NOT NULL
)
SELECT l.tx_id, l.pat_enc_csn_id, l.cpt_code, l.amount,
       CASE WHEN l.amount < 0 THEN if(partner_tx_id IS NULL, 'unmatched', 'reversal')
            ELSE if(partner_tx_id IS NULL, 'standing', 'reversed') END AS line_state,
       partner_tx_id, abs(l.post_date - p.post_date)::INT AS days_to_reversal
FROM lines l LEFT JOIN pairs USING (tx_id) LEFT JOIN lines p ON p.tx_id = partner_tx_id
