-- @part_of contact_features
SELECT lan, call_frequency, sms_frequency, field_frequency FROM whole
