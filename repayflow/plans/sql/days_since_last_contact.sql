WITH
-- @views
done AS (SELECT 1)
SELECT c.contact_id, c.lan, c.created_at, g.time_since_last_contact
FROM con c LEFT JOIN cfull g USING (contact_id)
