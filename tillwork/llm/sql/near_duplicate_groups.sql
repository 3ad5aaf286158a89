-- Documents connected by chains of pairs that share three quarters of their five-word shingles.
WITH RECURSIVE texts AS (
  SELECT doc_id,
         regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+'
         ) AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest(
           [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
         ) AS shingle
  FROM texts
  WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM texts LEFT JOIN shingles USING (doc_id)
  GROUP BY doc_id
), shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
  FROM shingles a JOIN shingles b USING (shingle)
  GROUP BY 1, 2
), links AS (
  SELECT one, other
  FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
), reach(doc_id, member) AS (
  SELECT doc_id, doc_id FROM texts
  UNION
  SELECT doc_id, other FROM reach JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
