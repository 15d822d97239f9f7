-- Match ids held by two or more stored rows.
SELECT id, CAST(count(*) AS BIGINT) AS rows,
       list_sort(list(DISTINCT platform) FILTER (WHERE platform IS NOT NULL)) AS platforms,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM matches WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
