WITH taken AS (
    SELECT *, count(DISTINCT pat_enc_csn_id) OVER (PARTITION BY protocol_name, fiscal_year) AS total
    FROM order_activations
    WHERE protocol_name IS NOT NULL AND fiscal_year IS NOT NULL
      AND pat_enc_csn_id IS NOT NULL AND order_description IS NOT NULL
), counted AS (
    SELECT protocol_name, fiscal_year, order_description, total,
           count(DISTINCT pat_enc_csn_id) AS encounters
    FROM taken GROUP BY ALL
)
SELECT protocol_name, fiscal_year,
       (row_number() OVER (PARTITION BY protocol_name, fiscal_year
                           ORDER BY encounters DESC, order_description))::INT AS order_rank,
       order_description, encounters, encounters / total AS encounter_share
FROM counted QUALIFY order_rank <= 5
