WITH
-- @views
ranked AS (
  SELECT c.contact_id, d.due_id, d.due_date
  FROM con c JOIN cur d ON c.lan = d.lan AND d.due_date IS NOT NULL AND c.created_at IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY c.contact_id
    ORDER BY abs(epoch_us(d.due_date) - epoch_us(c.created_at)), d.due_date,
      CASE WHEN d.due_date <= c.created_at THEN -d.due_id ELSE d.due_id END) = 1
)
SELECT c.contact_id, c.lan, c.created_at, r.due_id, r.due_date
FROM con c LEFT JOIN ranked r USING (contact_id)
