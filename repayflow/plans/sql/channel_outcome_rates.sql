WITH
-- @views
ranked AS (
  SELECT c.contact_id, d.due_id, d.fl_bounce_tp3
  FROM con c JOIN cur d ON c.lan = d.lan AND d.due_date >= c.created_at
  QUALIFY row_number() OVER (PARTITION BY c.contact_id ORDER BY d.due_date, d.due_id) = 1
)
SELECT c.type,
  count(*)::BIGINT AS contacts,
  count(r.due_id)::BIGINT AS linked,
  count(*) FILTER (WHERE r.fl_bounce_tp3 = 1)::BIGINT AS bounced_tp3,
  (count(*) FILTER (WHERE r.fl_bounce_tp3 = 1)) / nullif(count(r.fl_bounce_tp3), 0) AS tp3_rate
FROM con c LEFT JOIN ranked r USING (contact_id)
GROUP BY c.type
