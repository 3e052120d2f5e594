WITH
-- @views
done AS (SELECT 1)
SELECT c.due_id, c.lan, c.due_date, s.time_since_last_due
FROM cur c LEFT JOIN dstreak s USING (due_id)
