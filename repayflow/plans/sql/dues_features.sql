WITH
-- @views
streaks AS (
  SELECT lan, count(*) AS len FROM dstreak WHERE is_pl = 1 GROUP BY lan, grp
),
sagg AS (
  SELECT lan, count(*)::BIGINT AS num_pl_streaks, avg(len) AS avg_pl_streak_length FROM streaks GROUP BY lan
)
SELECT d.lan,
  avg(time_since_last_due) AS avg_duration_between_dues,
  coalesce(any_value(s.num_pl_streaks), 0)::BIGINT AS num_pl_streaks,
  any_value(s.avg_pl_streak_length) AS avg_pl_streak_length,
  count(due_date)::BIGINT AS total_num_dues,
  avg(mob_due) AS avg_mob_due,
  avg(CASE WHEN isnan(pre_due_pos) THEN NULL ELSE pre_due_pos END) AS avg_pre_due_pos,
  avg(due_loan_count) AS avg_due_loan_count,
  avg(CASE WHEN isnan(monthend_pos) THEN NULL ELSE monthend_pos END) AS avg_monthend_pos,
  avg(CASE WHEN isnan(bounce_pos) THEN NULL ELSE bounce_pos END) AS avg_bounce_pos,
  avg(CASE WHEN isnan(unresolved_pos) THEN NULL ELSE unresolved_pos END) AS avg_unresolved_pos,
  avg(CASE WHEN isnan(current_bounce_pos) THEN NULL ELSE current_bounce_pos END) AS avg_current_bounce_pos,
  avg(CASE WHEN isnan(current_unresolved_pos) THEN NULL ELSE current_unresolved_pos END) AS avg_current_unresolved_pos,
  avg(CASE WHEN isnan(emi_amount_expected_retro) THEN NULL ELSE emi_amount_expected_retro END) AS avg_emi_amount_expected_retro,
  avg(CASE WHEN isnan(bounce_tp3_pos) THEN NULL ELSE bounce_tp3_pos END) AS avg_bounce_tp3_pos,
  avg(CASE WHEN isnan(bounce_tp5_pos) THEN NULL ELSE bounce_tp5_pos END) AS avg_bounce_tp5_pos,
  avg(CASE WHEN isnan(current_monthend_pos) THEN NULL ELSE current_monthend_pos END) AS avg_current_monthend_pos,
  avg(CASE WHEN isnan(proportion_of_payment) THEN NULL ELSE proportion_of_payment END) AS avg_proportion_of_payment,
  avg(CASE WHEN isnan(credit_utilization) THEN NULL ELSE credit_utilization END) AS avg_credit_utilization,
  coalesce(count(*) FILTER (WHERE fl_bounce = 1) / nullif(count(fl_bounce), 0), 0.0) AS prop_fl_bounce,
  coalesce(count(*) FILTER (WHERE fl_unresolved = 1) / nullif(count(fl_unresolved), 0), 0.0) AS prop_fl_unresolved,
  coalesce(count(*) FILTER (WHERE fl_current_due = 1) / nullif(count(fl_current_due), 0), 0.0) AS prop_fl_current_due,
  coalesce(count(*) FILTER (WHERE fl_bounce_tp3 = 1) / nullif(count(fl_bounce_tp3), 0), 0.0) AS prop_fl_bounce_tp3,
  coalesce(count(*) FILTER (WHERE fl_bounce_tp5 = 1) / nullif(count(fl_bounce_tp5), 0), 0.0) AS prop_fl_bounce_tp5
FROM dstreak d LEFT JOIN sagg s USING (lan)
GROUP BY d.lan
