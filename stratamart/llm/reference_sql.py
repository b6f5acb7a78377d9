"""Reference DuckDB SQL for the exactly specified parts of the query results, written for clarity rather than scale."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT row_id, item_id, is_item, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), item_windows AS (
    SELECT DISTINCT item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 13)
), document_windows AS (
    SELECT row_id, place, run[:width] AS run
    FROM runs JOIN (SELECT DISTINCT len(run) AS width FROM item_windows) ON width <= len(run)
    WHERE NOT is_item
), hits AS (
    SELECT row_id, item_id, unnest(range(place, place + len(run))) AS hit
    FROM document_windows JOIN item_windows USING (run)
), totals AS (
    SELECT row_id, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_list
    FROM hits GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_list, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (row_id)
WHERE NOT is_item
"""

HEURISTIC_RULES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
), repeated AS (
    SELECT row_id, place FROM runs WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY row_id, run) > 1
), totals AS (
    SELECT row_id, count(DISTINCT covered) AS repeat_words
    FROM (SELECT row_id, unnest(range(place, place + 8)) AS covered FROM repeated) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN totals USING (row_id)
"""

URL_RULE_MATCHES_SQL = r"""
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
), parsed AS (
    SELECT row_number() OVER () AS row_id, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rule) DESC) = 1
"""
