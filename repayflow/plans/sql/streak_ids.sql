WITH
-- @views
runs AS (
  SELECT due_id,
    sum(CASE WHEN prev_pl IS NOT NULL AND prev_pl <> is_pl THEN 1 ELSE 0 END)
      OVER (PARTITION BY lan ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 1 AS streak_id
  FROM (SELECT *, lag(is_pl) OVER (PARTITION BY lan ORDER BY rn) AS prev_pl FROM dseq)
)
SELECT c.due_id, c.lan,
  (CASE WHEN c.due_level_tenor_type = 'PL only' THEN 1 ELSE 0 END)::INT AS is_pl,
  r.streak_id::BIGINT AS streak_id
FROM cur c LEFT JOIN runs r USING (due_id)
