WITH texts AS (
  SELECT row_number() OVER () AS row_no, * FROM (
    SELECT false AS is_target, doc_id, text FROM documents
    UNION ALL
    SELECT true, NULL, text FROM benchmark)),
features AS (
  SELECT row_no, is_target, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
  FROM texts),
-- CRC-32, a bit at a time. Each step takes in a byte or nothing, and 3988292384 is the polynomial.
steps AS (
  SELECT word, flatten([[('0x' || byte)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                        FOR byte IN regexp_extract_all(hex(word), '..')]) AS inputs
  FROM (SELECT DISTINCT word FROM features)),
buckets AS (
  SELECT word, xor(4294967295, list_reduce(
           inputs, lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
           4294967295)) % 10000 AS bucket
  FROM steps),
counts AS (
  SELECT bucket, count(*) FILTER (NOT is_target)::DOUBLE AS s, count(*) FILTER (is_target)::DOUBLE AS t
  FROM features JOIN buckets USING (word) GROUP BY ALL),
gains AS (
  SELECT bucket, floor(1000 * ln(
           (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
  FROM counts),
weighed AS (
  SELECT doc_id, count(word) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
         ('0x' || left(sha256(concat('2024:', doc_id)), 8))::BIGINT::DOUBLE AS h
  FROM texts t LEFT JOIN features USING (row_no) LEFT JOIN buckets USING (word) LEFT JOIN gains USING (bucket)
  WHERE NOT t.is_target
  GROUP BY row_no, doc_id),
scored AS (
  SELECT *, n_features >= 20 AS eligible,
         weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
  FROM weighed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
         count(*) OVER (PARTITION BY eligible) // 10 AS n_drawn
  FROM scored)
SELECT doc_id, n_features, weight, score, CASE WHEN eligible AND place <= n_drawn THEN place END AS rank
FROM ranked
