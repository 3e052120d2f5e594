WITH
-- @views
d AS (
  SELECT w.window_key, count(d.due_id) AS due_rows, count(DISTINCT d.lan) AS loans
  FROM wins w LEFT JOIN cur d ON CAST(d.due_date AS DATE) BETWEEN w.window_start AND w.window_end
  GROUP BY w.window_key
),
c AS (
  SELECT w.window_key, count(c.contact_id) AS contact_rows
  FROM wins w LEFT JOIN con c ON CAST(c.created_at AS DATE) BETWEEN w.window_start AND w.window_end
  GROUP BY w.window_key
)
SELECT w.window_key, w.window_start, w.window_end,
  d.due_rows::BIGINT AS due_rows, c.contact_rows::BIGINT AS contact_rows, d.loans::BIGINT AS loans
FROM wins w JOIN d USING (window_key) JOIN c USING (window_key)
