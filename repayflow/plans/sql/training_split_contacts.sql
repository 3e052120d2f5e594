WITH
-- @views
ranked AS (
  SELECT c.contact_id, d.due_id
  FROM con c JOIN cur d ON c.lan = d.lan AND d.due_date >= c.created_at
  QUALIFY row_number() OVER (PARTITION BY c.contact_id ORDER BY d.due_date, d.due_id) = 1
)
SELECT w.window_key, w.window_start, w.window_end, c.contact_id, c.lan, c.created_at, r.due_id
FROM con c JOIN wins w ON CAST(c.created_at AS DATE) BETWEEN w.window_start AND w.window_end
LEFT JOIN ranked r USING (contact_id)
