"""DuckDB SQL for the results that SQL can state. The tests compare the queries with it."""

# DuckDB has no CRC-32, so this folds the id's digits in bit by bit with the reflected polynomial 0xEDB88320.
_CRC32_OF_ID = """
xor(4294967295, list_reduce(
    flatten([[ascii(digit), 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')])::BIGINT[],
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
    4294967295
))"""

UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, {_CRC32_OF_ID} % 7 = 2 AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
),
urls AS (
    SELECT page_id, part.path AS path,
        translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""
