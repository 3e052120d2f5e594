-- @part_of dues_features
SELECT lan, avg_duration_between_dues, total_num_dues FROM whole
