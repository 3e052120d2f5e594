WITH
-- @views
done AS (SELECT 1)
SELECT c.due_id, c.lan, s.is_pl_streak_end::INT AS is_pl_streak_end
FROM cur c LEFT JOIN dstreak s USING (due_id)
