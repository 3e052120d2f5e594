-- @part_of contact_features
SELECT lan, call_count, sms_count, field_count, total_contacts FROM whole
