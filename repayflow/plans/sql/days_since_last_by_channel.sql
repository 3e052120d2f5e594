WITH
-- @views
done AS (SELECT 1)
SELECT c.contact_id, c.lan, c.created_at, c.type,
  g.time_since_last_call, g.time_since_last_sms, g.time_since_last_disposition_event
FROM con c LEFT JOIN cfull g USING (contact_id)
