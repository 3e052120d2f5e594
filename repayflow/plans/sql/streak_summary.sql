-- @part_of dues_features
SELECT lan, num_pl_streaks, avg_pl_streak_length FROM whole
