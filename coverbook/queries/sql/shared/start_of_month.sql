cutoff AS (SELECT TIMESTAMP '2026-06-01')
