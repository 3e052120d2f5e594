WITH
-- @views
done AS (SELECT 1)
SELECT c.due_id, c.lan, s.current_pl_streak::INT AS current_pl_streak
FROM cur c LEFT JOIN dstreak s USING (due_id)
