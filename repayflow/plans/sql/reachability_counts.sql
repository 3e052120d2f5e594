-- @part_of contact_features
SELECT lan, answered, not_answered FROM whole
