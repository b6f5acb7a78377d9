-- The places that the audit sample fills, without the facts drawn for them.
SELECT store_sk, unnest(generate_series(1, least(20, count(*)))) AS sample_no, count(*) AS stratum_rows,
    count(*) / least(20, count(*)) AS weight
FROM fact_sales GROUP BY store_sk
