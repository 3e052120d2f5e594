WITH
-- @views
done AS (SELECT 1)
SELECT due_id, lan, due_level_tenor_type,
  (CASE WHEN due_level_tenor_type = 'PL only' THEN 1 ELSE 0 END)::INT AS is_pl
FROM cur
