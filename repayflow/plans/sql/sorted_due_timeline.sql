WITH
-- @views
done AS (SELECT 1)
SELECT due_id, lan, due_date,
  row_number() OVER (ORDER BY lan ASC NULLS LAST, due_date ASC NULLS LAST, due_id) AS position
FROM cur
