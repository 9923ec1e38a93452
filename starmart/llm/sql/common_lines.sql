WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, position, line,
        translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split)
), common AS (
    SELECT line_key FROM lines WHERE line_key <> ''
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.line_key) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY position) FILTER (common.line_key IS NULL), ''
    )) AS kept_sha256
FROM lines LEFT JOIN common ON lines.line_key = common.line_key
GROUP BY doc_id
