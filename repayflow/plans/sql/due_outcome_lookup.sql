WITH
-- @views
done AS (SELECT 1)
SELECT due_id, lan, due_date, fl_bounce_tp3, fl_bounce_tp5 FROM cur
