-- @part_of contact_features
SELECT lan, is_message_only FROM whole
