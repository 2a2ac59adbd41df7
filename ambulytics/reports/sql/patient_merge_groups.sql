WITH RECURSIVE pointers AS (
    SELECT mrn AS a, merged_into_mrn AS b FROM patient
    WHERE a <> b AND b IN (SELECT mrn FROM patient)
), reach AS (
    SELECT mrn, mrn AS member FROM patient WHERE mrn IS NOT NULL
    UNION
    SELECT mrn, b FROM reach JOIN (FROM pointers UNION SELECT b, a FROM pointers) ON a = member
)
SELECT mrn, coalesce(min(member) FILTER (member NOT IN (SELECT a FROM pointers)), min(member))
           AS surviving_mrn,
       count(*) AS group_size, coalesce(sum(n), 0)::BIGINT AS group_visits
FROM reach
LEFT JOIN (SELECT mrn AS member, count(*) AS n FROM {{completed_visits}} GROUP BY 1) USING (member)
GROUP BY 1
