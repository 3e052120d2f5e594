WITH
-- @views
done AS (SELECT 1)
SELECT contact_id, lan, created_at,
  row_number() OVER (ORDER BY lan ASC NULLS LAST, created_at ASC NULLS LAST, contact_id) AS position
FROM con
