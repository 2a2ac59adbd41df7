WITH counted AS (
    SELECT month_start, column_name, if(lower(rtrim(text, ' ')) = 'null', NULL, text) AS kept,
           count(*) OVER (PARTITION BY month_start, column_name, kept) AS frequency
    FROM {{landing_text_values}}
)
SELECT month_start, column_name, count(*) AS row_count, row_count - count(kept) AS missing,
       count(DISTINCT kept) AS distinct_values,
       count(*) FILTER (regexp_full_match(kept, ' *([+-]?[0-9]{1,9})? *')) AS whole_numbers,
       max(length(kept))::INT AS max_length,
       first(kept ORDER BY frequency DESC, kept) FILTER (kept IS NOT NULL) AS top_value
FROM counted GROUP BY 1, 2
