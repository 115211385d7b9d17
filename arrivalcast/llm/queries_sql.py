"""DuckDB SQL for the parts of the text queries that do not depend on a trained model."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS = rf"regexp_extract_all({_ASCII_LOWER.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+')"

URL_RULE_MATCHES = f"""
WITH rules(host, path) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
parts AS (
    SELECT page_id, {_ASCII_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, parts.host, parts.path, arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
GROUP BY ALL"""

# DuckDB has no CRC-32 function, so compute it bit by bit over ``doc_id`` as a string. 3988292384 is the polynomial.
_CRC32 = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda crc, bit: xor(crc >> 1, 3988292384 * xor(crc & 1, bit)), 4294967295))"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, {_CRC32} % 10 = 0 AS held_out, unnest(list_append({_WORDS}, ' ')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL"""
