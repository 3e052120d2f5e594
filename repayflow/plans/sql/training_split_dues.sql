WITH
-- @views
done AS (SELECT 1)
SELECT w.window_key, w.window_start, w.window_end, d.due_id, d.lan, d.due_date
FROM cur d JOIN wins w ON CAST(d.due_date AS DATE) BETWEEN w.window_start AND w.window_end
