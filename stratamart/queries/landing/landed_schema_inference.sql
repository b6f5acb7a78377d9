WITH cells AS (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS v
    FROM ${split_lines}
    WHERE line_text != ''
)
SELECT file_name, field_no::INTEGER AS field_no, h.v AS column_name,
    CASE
        WHEN count(d.v) = 0 THEN 'string'
        WHEN bool_and(d.v SIMILAR TO '[+-]?[0-9]+') AND count(try_cast(d.v AS INTEGER)) = count(d.v) THEN 'int'
        WHEN bool_and(d.v SIMILAR TO '[+-]?[0-9]+') AND count(try_cast(d.v AS BIGINT)) = count(d.v) THEN 'bigint'
        WHEN bool_and(d.v SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?') THEN 'double'
        WHEN bool_and(d.v SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND d.v >= '0001')
            AND count(try_cast(d.v AS DATE)) = count(d.v) THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(d.v) AS value_count,
    count(d.line_no) - count(d.v) AS null_count
FROM (FROM cells WHERE line_no = 1) AS h
LEFT JOIN (FROM cells WHERE line_no > 1) AS d USING (file_name, width, field_no)
GROUP BY file_name, field_no, h.v
