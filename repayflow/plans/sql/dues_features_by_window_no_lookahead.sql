WITH
-- @views
wcur AS (
  SELECT w.window_key, w.window_start, w.window_end, c.*
  FROM cur c JOIN wins w ON CAST(c.due_date AS DATE) BETWEEN w.window_start AND w.window_end
),
wcon AS (
  SELECT w.window_key, w.window_start, w.window_end, c.*
  FROM con c JOIN wins w ON CAST(c.created_at AS DATE) BETWEEN w.window_start AND w.window_end
),
wdseq AS (
  SELECT *,
    (CASE WHEN due_level_tenor_type = 'PL only' THEN 1 ELSE 0 END)::INT AS is_pl,
    row_number() OVER (PARTITION BY window_key, lan ORDER BY due_date ASC NULLS LAST, due_id) AS rn,
    lag(due_date) OVER (PARTITION BY window_key, lan ORDER BY due_date ASC NULLS LAST, due_id) AS prev_t
  FROM wcur WHERE lan IS NOT NULL
),
wdruns AS (
  SELECT *,
    rn - row_number() OVER (PARTITION BY window_key, lan, is_pl ORDER BY due_date ASC NULLS LAST, due_id) AS grp
  FROM wdseq
),
wdstreak AS (
  SELECT *,
    CAST(floor((epoch_us(due_date) - epoch_us(prev_t)) / 86400000000.0) AS BIGINT) AS time_since_last_due,
    CASE WHEN is_pl = 1 THEN row_number() OVER (PARTITION BY window_key, lan, is_pl, grp ORDER BY rn) ELSE 0 END AS current_pl_streak,
    CASE WHEN is_pl = 1 AND rn = max(rn) OVER (PARTITION BY window_key, lan, is_pl, grp) THEN 1 ELSE 0 END AS is_pl_streak_end
  FROM wdruns
),
wcgap AS (
  SELECT *,
    CAST(floor((epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY window_key, lan ORDER BY created_at ASC NULLS LAST, contact_id))) / 86400000000.0) AS BIGINT) AS time_since_last_contact
  FROM wcon WHERE lan IS NOT NULL
),
wcchan AS (
  SELECT window_key, contact_id,
    CAST(floor((epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY window_key, lan, type ORDER BY created_at ASC NULLS LAST, contact_id))) / 86400000000.0) AS BIGINT) AS gap
  FROM wcon WHERE lan IS NOT NULL AND type IN ('CALL', 'SMS', 'DISPOSITION')
),
wcfull AS (
  SELECT g.*,
    CASE WHEN g.type = 'CALL' THEN h.gap END AS time_since_last_call,
    CASE WHEN g.type = 'SMS' THEN h.gap END AS time_since_last_sms,
    CASE WHEN g.type = 'DISPOSITION' THEN h.gap END AS time_since_last_disposition_event
  FROM wcgap g LEFT JOIN wcchan h USING (window_key, contact_id)
),
wd AS (SELECT * FROM wdstreak)
SELECT window_key, window_start, window_end, lan,
  avg(time_since_last_due) AS avg_duration_between_dues,
  (count(*) FILTER (WHERE is_pl_streak_end = 1))::BIGINT AS num_pl_streaks,
  avg(CASE WHEN is_pl_streak_end = 1 THEN current_pl_streak END) AS avg_pl_streak_length,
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
FROM wd
GROUP BY window_key, window_start, window_end, lan
