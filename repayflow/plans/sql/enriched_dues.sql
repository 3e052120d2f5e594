WITH
-- @views
done AS (SELECT 1)
SELECT c.due_id, c.lan, c.due_date, c.due_level_tenor_type, s.time_since_last_due,
  s.current_pl_streak::INT AS current_pl_streak, s.is_pl_streak_end::INT AS is_pl_streak_end
FROM cur c LEFT JOIN dstreak s USING (due_id)
