WITH
-- @views
ranked AS (
  SELECT c.contact_id, d.due_id, d.due_date, d.fl_bounce_tp3, d.fl_bounce_tp5
  FROM con c JOIN cur d ON c.lan = d.lan AND d.due_date >= c.created_at
  QUALIFY row_number() OVER (PARTITION BY c.contact_id ORDER BY d.due_date, d.due_id) = 1
)
SELECT c.contact_id, c.lan, c.created_at, r.due_id, r.due_date, r.fl_bounce_tp3, r.fl_bounce_tp5
FROM con c LEFT JOIN ranked r USING (contact_id)
