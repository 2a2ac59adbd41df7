WITH texts AS (
  SELECT row_number() OVER () AS row_no, doc_id,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
places AS (
  SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word,
         generate_subscripts(words, 1) AS place
  FROM texts),
windows AS (
  SELECT *, CASE WHEN place + 12 <= n_words THEN string_agg(word, ' ') OVER (
           PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) END AS phrase
  FROM places),
judged AS (
  SELECT *, phrase IS NOT NULL AND coalesce(doc_id > min(doc_id) OVER (PARTITION BY phrase), false) AS repeats
  FROM windows),
covered AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS removed
  FROM judged)
SELECT t.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts t LEFT JOIN covered USING (row_no)
GROUP BY t.row_no, t.doc_id
