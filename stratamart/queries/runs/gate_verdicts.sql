WITH results(gate_name, check_name, verdict) AS (
    SELECT 'archival', zone_name || '.' || source_name, status FROM ${landing_gate}
    UNION ALL SELECT 'bronze_gate', table_name || '.' || check_name, status FROM ${bronze_gate}
    UNION ALL SELECT 'silver_gate', check_name, status FROM ${silver_gate}
    UNION ALL SELECT 'gold_gate', check_name, status FROM ${gold_gate}
)
SELECT gate_name, count(*) AS check_count, count(*) FILTER (verdict = 'FAIL') AS failures,
    string_agg(check_name, ',' ORDER BY check_name) FILTER (verdict = 'FAIL') AS failed_checks,
    if(failures = 0, 'PASS', 'FAIL') AS status
FROM results GROUP BY gate_name
