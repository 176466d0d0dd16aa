WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda first: array_to_string(words[first : first + 4], ' ')
    )) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
