WITH
-- @views
ranked AS (
  SELECT c.contact_id, c.type, d.due_id
  FROM con c JOIN cur d ON c.lan = d.lan AND d.due_date >= c.created_at
  QUALIFY row_number() OVER (PARTITION BY c.contact_id ORDER BY d.due_date, d.due_id) = 1
),
per AS (
  SELECT due_id, count(*) AS n, count(*) FILTER (WHERE type = 'CALL') AS calls FROM ranked GROUP BY due_id
)
SELECT d.due_id, d.lan, d.due_date, d.fl_bounce_tp3,
  coalesce(p.n, 0)::BIGINT AS contacts, coalesce(p.calls, 0)::BIGINT AS calls
FROM cur d LEFT JOIN per p USING (due_id)
