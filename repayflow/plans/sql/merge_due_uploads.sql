WITH
-- @views
lines AS (
-- @include ingest_due_uploads
),
cand AS (
  SELECT due_id, extracted_at, 0 AS is_upload, NULL::VARCHAR AS f, NULL::INTEGER AS l FROM cur
  UNION ALL
  SELECT due_id, extracted_at, 1, source_file, line_number FROM lines WHERE due_id IS NOT NULL
),
win AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY due_id ORDER BY extracted_at DESC NULLS LAST, is_upload DESC, f DESC NULLS LAST, l DESC NULLS LAST) = 1
)
SELECT w.due_id,
  CASE WHEN w.is_upload = 1 THEN u.lan ELSE t.lan END AS lan,
  CASE WHEN w.is_upload = 1 THEN u.due_date ELSE t.due_date END AS due_date,
  CASE WHEN w.is_upload = 1 THEN u.mob_due ELSE t.mob_due END AS mob_due,
  t.fl_thin_file, t.bureau_bucket,
  CASE WHEN w.is_upload = 1 THEN u.pre_due_pos ELSE t.pre_due_pos END AS pre_due_pos,
  CASE WHEN w.is_upload = 1 THEN u.due_loan_count ELSE t.due_loan_count END AS due_loan_count,
  CASE WHEN w.is_upload = 1 THEN u.due_level_tenor_type ELSE t.due_level_tenor_type END AS due_level_tenor_type,
  t.due_level_interest_type, t.cust_level_tenor_type, t.cust_level_interest_type, t.line_bucket, t.age, t.emi_counter,
  CASE WHEN w.is_upload = 1 THEN u.fl_bounce ELSE t.fl_bounce END AS fl_bounce,
  CASE WHEN w.is_upload = 1 THEN u.monthend_pos ELSE t.monthend_pos END AS monthend_pos,
  CASE WHEN w.is_upload = 1 THEN u.bounce_pos ELSE t.bounce_pos END AS bounce_pos,
  CASE WHEN w.is_upload = 1 THEN u.fl_unresolved ELSE t.fl_unresolved END AS fl_unresolved,
  CASE WHEN w.is_upload = 1 THEN u.unresolved_pos ELSE t.unresolved_pos END AS unresolved_pos,
  CASE WHEN w.is_upload = 1 THEN u.fl_current_due ELSE t.fl_current_due END AS fl_current_due,
  CASE WHEN w.is_upload = 1 THEN u.current_bounce_pos ELSE t.current_bounce_pos END AS current_bounce_pos,
  t.fl_current_unresolved,
  CASE WHEN w.is_upload = 1 THEN u.current_unresolved_pos ELSE t.current_unresolved_pos END AS current_unresolved_pos,
  CASE WHEN w.is_upload = 1 THEN u.emi_amount_expected_retro ELSE t.emi_amount_expected_retro END AS emi_amount_expected_retro,
  CASE WHEN w.is_upload = 1 THEN u.fl_bounce_tp3 ELSE t.fl_bounce_tp3 END AS fl_bounce_tp3,
  t.fl_bounce_hybrid,
  CASE WHEN w.is_upload = 1 THEN u.bounce_tp3_pos ELSE t.bounce_tp3_pos END AS bounce_tp3_pos,
  CASE WHEN w.is_upload = 1 THEN u.fl_bounce_tp5 ELSE t.fl_bounce_tp5 END AS fl_bounce_tp5,
  CASE WHEN w.is_upload = 1 THEN u.bounce_tp5_pos ELSE t.bounce_tp5_pos END AS bounce_tp5_pos,
  CASE WHEN w.is_upload = 1 THEN u.current_monthend_pos ELSE t.current_monthend_pos END AS current_monthend_pos,
  t.annual_limit,
  CASE WHEN w.is_upload = 1 THEN u.proportion_of_payment ELSE t.proportion_of_payment END AS proportion_of_payment,
  CASE WHEN w.is_upload = 1 THEN u.credit_utilization ELSE t.credit_utilization END AS credit_utilization,
  t.current_pl_only_streak, t.previous_pl_only_streak, t.fl_pl_only,
  w.extracted_at,
  CASE WHEN w.is_upload = 1 THEN 'upload' ELSE 'table' END AS source
FROM win w
LEFT JOIN cur t ON t.due_id = w.due_id
LEFT JOIN lines u ON w.is_upload = 1 AND u.source_file = w.f AND u.line_number = w.l
