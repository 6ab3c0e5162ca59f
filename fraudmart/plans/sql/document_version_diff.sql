, pieces AS (
    SELECT DISTINCT edition_id, paragraph
    FROM (SELECT edition_id, unnest(string_split(text, chr(10))) AS paragraph FROM document_edition) WHERE paragraph <> ''
), follows AS (
    SELECT document_id, edition_id, edition_date, lag(edition_id) OVER (PARTITION BY document_id ORDER BY edition_date, edition_id) AS before
    FROM document_edition
)
SELECT document_id, f.edition_id, edition_date, 'added' AS change, paragraph FROM follows f JOIN pieces p ON p.edition_id = f.edition_id
WHERE before IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pieces o WHERE o.edition_id = f.before AND o.paragraph = p.paragraph)
UNION ALL
SELECT document_id, f.edition_id, edition_date, 'removed', paragraph FROM follows f JOIN pieces p ON p.edition_id = f.before
WHERE NOT EXISTS (SELECT 1 FROM pieces o WHERE o.edition_id = f.edition_id AND o.paragraph = p.paragraph)
