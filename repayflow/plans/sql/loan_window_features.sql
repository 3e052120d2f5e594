WITH d AS (
-- @include dues_features_by_window
), c AS (
-- @include contact_features_by_window
)
SELECT window_key, window_start, window_end, lan,
  d.* EXCLUDE (window_key, window_start, window_end, lan), c.* EXCLUDE (window_key, window_start, window_end, lan)
FROM d FULL OUTER JOIN c USING (window_key, window_start, window_end, lan)
