WITH
-- @views
streaks AS (SELECT lan, grp, count(*) AS len FROM dstreak WHERE is_pl = 1 GROUP BY lan, grp)
SELECT len::BIGINT AS streak_length, count(*)::BIGINT AS streaks FROM streaks GROUP BY len
