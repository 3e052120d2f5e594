-- @part_of dues_features
SELECT lan, prop_fl_bounce, prop_fl_unresolved, prop_fl_current_due, prop_fl_bounce_tp3, prop_fl_bounce_tp5 FROM whole
