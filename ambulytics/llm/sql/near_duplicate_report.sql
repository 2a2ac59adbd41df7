WITH RECURSIVE texts AS (
  SELECT row_number() OVER () AS row_no, doc_id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents),
places AS (
  SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM texts),
shingles AS (
  SELECT DISTINCT row_no, string_agg(word, ' ') OVER (
           PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM places
  QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (
  SELECT row_no, doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL),
common AS (
  SELECT x.row_no AS a, y.row_no AS b, count(*) AS shared
  FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
  SELECT a, b FROM common JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
  WHERE 100 * shared >= 80 * (x.size + y.size - shared)),
reached(row_no, doc_id) AS (
  SELECT row_no, doc_id FROM sizes
  UNION
  SELECT b, doc_id FROM reached JOIN links ON a = row_no)
SELECT s.doc_id, size AS n_shingles, min(r.doc_id) AS component_id
FROM sizes s JOIN reached r USING (row_no)
GROUP BY s.row_no, s.doc_id, size
