WITH
-- @views
done AS (SELECT 1)
SELECT * FROM con
