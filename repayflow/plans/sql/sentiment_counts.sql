-- @part_of contact_features
SELECT lan, pos_response, neg_response, neu_response, unknown_response FROM whole
