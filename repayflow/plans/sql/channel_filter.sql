WITH
-- @views
done AS (SELECT 1)
SELECT contact_id, lan, created_at, call_duration FROM con WHERE type = 'CALL'
