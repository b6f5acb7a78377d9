FROM ${silver_gate} WHERE check_name != 'date_continuity'
UNION ALL
SELECT 'date_continuity', count(*), if(count(*) = 0, 'PASS', 'FAIL')
FROM ${customer_history_audit} WHERE problem IN ('gap', 'overlap')
