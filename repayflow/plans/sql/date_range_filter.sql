WITH
-- @views
done AS (SELECT 1)
SELECT due_id, lan, due_date FROM cur
WHERE CAST(due_date AS DATE) BETWEEN DATE '2023-09-05' AND DATE '2024-09-04'
