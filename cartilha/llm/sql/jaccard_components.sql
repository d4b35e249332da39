-- Components of the documents whose four-word shingles have a Jaccard similarity of 0.85 or more.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        list_zip(words, words[2:], words[3:], words[4:])[:greatest(len(words) - 3, 1)],
        lambda four: concat_ws(' ', four[1], four[2], four[3], four[4]))) AS shingles
    FROM texts
),
postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
