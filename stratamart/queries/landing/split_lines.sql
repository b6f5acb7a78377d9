-- Every landed line with its field values, which are null if its quoting is not proper.
SELECT *,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
    ) END AS fields
FROM landed_lines
