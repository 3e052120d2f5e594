WITH d AS (
-- @include dues_features
), c AS (
-- @include contact_features
)
SELECT lan, d.* EXCLUDE (lan), c.* EXCLUDE (lan)
FROM d FULL OUTER JOIN c USING (lan)
