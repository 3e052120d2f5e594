-- @part_of contact_features
SELECT lan, avg_time_between_calls, avg_time_between_sms, avg_time_between_field, avg_time_between_all, avg_call_duration FROM whole
