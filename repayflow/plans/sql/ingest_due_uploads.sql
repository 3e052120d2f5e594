SELECT source_file, line_number,
  (CASE WHEN try_cast(trim(due_id) AS DECIMAL(38,6)) = floor(try_cast(trim(due_id) AS DECIMAL(38,6))) THEN try_cast(try_cast(trim(due_id) AS DECIMAL(38,6)) AS BIGINT) END) AS due_id,
  (CASE WHEN try_cast(trim(lan) AS DECIMAL(38,6)) = floor(try_cast(trim(lan) AS DECIMAL(38,6))) THEN try_cast(try_cast(trim(lan) AS DECIMAL(38,6)) AS BIGINT) END) AS lan,
  (CASE
    WHEN due_date IS NULL OR trim(due_date) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL
    WHEN regexp_full_match(trim(due_date), '\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2})?)?') THEN coalesce(
      try_strptime(replace(trim(due_date), 'T', ' '), '%Y-%m-%d %H:%M:%S'), try_strptime(replace(trim(due_date), 'T', ' '), '%Y-%m-%d %H:%M'), try_strptime(trim(due_date), '%Y-%m-%d'))
    WHEN regexp_full_match(trim(due_date), '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?') THEN coalesce(
      try_strptime(trim(due_date), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(due_date), '%m/%d/%Y %H:%M'), try_strptime(trim(due_date), '%m/%d/%Y'),
      try_strptime(trim(due_date), '%d/%m/%Y %H:%M:%S'), try_strptime(trim(due_date), '%d/%m/%Y %H:%M'), try_strptime(trim(due_date), '%d/%m/%Y'))
    WHEN regexp_full_match(trim(due_date), '\d{1,2} [A-Za-z]{3} \d{4}') THEN try_strptime(trim(due_date), '%d %b %Y')
    WHEN regexp_full_match(trim(due_date), '[A-Za-z]{3} \d{1,2}, \d{4}') THEN try_strptime(trim(due_date), '%b %d, %Y')
    WHEN regexp_full_match(trim(due_date), '\d{8}') THEN try_strptime(trim(due_date), '%Y%m%d')
    WHEN regexp_full_match(trim(due_date), '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(trim(due_date), '%Y/%m/%d')
  END)::TIMESTAMP AS due_date,
  (CASE WHEN try_cast(trim(mob_due) AS DECIMAL(38,6)) = floor(try_cast(trim(mob_due) AS DECIMAL(38,6))) THEN try_cast(try_cast(trim(mob_due) AS DECIMAL(38,6)) AS INTEGER) END) AS mob_due,
  (CASE WHEN try_cast(trim(due_loan_count) AS DECIMAL(38,6)) = floor(try_cast(trim(due_loan_count) AS DECIMAL(38,6))) THEN try_cast(try_cast(trim(due_loan_count) AS DECIMAL(38,6)) AS INTEGER) END) AS due_loan_count,
  (CASE WHEN (due_level_tenor_type IS NULL OR trim(due_level_tenor_type) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL ELSE due_level_tenor_type END) AS due_level_tenor_type,
  (CASE WHEN (pre_due_pos IS NULL OR trim(pre_due_pos) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(pre_due_pos) AS DOUBLE)) THEN NULL ELSE try_cast(trim(pre_due_pos) AS DOUBLE) END) AS pre_due_pos,
  (CASE WHEN (monthend_pos IS NULL OR trim(monthend_pos) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(monthend_pos) AS DOUBLE)) THEN NULL ELSE try_cast(trim(monthend_pos) AS DOUBLE) END) AS monthend_pos,
  (CASE WHEN (bounce_pos IS NULL OR trim(bounce_pos) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(bounce_pos) AS DOUBLE)) THEN NULL ELSE try_cast(trim(bounce_pos) AS DOUBLE) END) AS bounce_pos,
  (CASE WHEN (unresolved_pos IS NULL OR trim(unresolved_pos) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(unresolved_pos) AS DOUBLE)) THEN NULL ELSE try_cast(trim(unresolved_pos) AS DOUBLE) END) AS unresolved_pos,
  (CASE WHEN (current_bounce_pos IS NULL OR trim(current_bounce_pos) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(current_bounce_pos) AS DOUBLE)) THEN NULL ELSE try_cast(trim(current_bounce_pos) AS DOUBLE) END) AS current_bounce_pos,
  (CASE WHEN (current_unresolved_pos IS NULL OR trim(current_unresolved_pos) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(current_unresolved_pos) AS DOUBLE)) THEN NULL ELSE try_cast(trim(current_unresolved_pos) AS DOUBLE) END) AS current_unresolved_pos,
  (CASE WHEN (emi_amount_expected_retro IS NULL OR trim(emi_amount_expected_retro) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(emi_amount_expected_retro) AS DOUBLE)) THEN NULL ELSE try_cast(trim(emi_amount_expected_retro) AS DOUBLE) END) AS emi_amount_expected_retro,
  (CASE WHEN (bounce_tp3_pos IS NULL OR trim(bounce_tp3_pos) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(bounce_tp3_pos) AS DOUBLE)) THEN NULL ELSE try_cast(trim(bounce_tp3_pos) AS DOUBLE) END) AS bounce_tp3_pos,
  (CASE WHEN (bounce_tp5_pos IS NULL OR trim(bounce_tp5_pos) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(bounce_tp5_pos) AS DOUBLE)) THEN NULL ELSE try_cast(trim(bounce_tp5_pos) AS DOUBLE) END) AS bounce_tp5_pos,
  (CASE WHEN (current_monthend_pos IS NULL OR trim(current_monthend_pos) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(current_monthend_pos) AS DOUBLE)) THEN NULL ELSE try_cast(trim(current_monthend_pos) AS DOUBLE) END) AS current_monthend_pos,
  (CASE WHEN (proportion_of_payment IS NULL OR trim(proportion_of_payment) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(proportion_of_payment) AS DOUBLE)) THEN NULL ELSE try_cast(trim(proportion_of_payment) AS DOUBLE) END) AS proportion_of_payment,
  (CASE WHEN (credit_utilization IS NULL OR trim(credit_utilization) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(credit_utilization) AS DOUBLE)) THEN NULL ELSE try_cast(trim(credit_utilization) AS DOUBLE) END) AS credit_utilization,
  (CASE WHEN (CASE WHEN (fl_bounce IS NULL OR trim(fl_bounce) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(fl_bounce) AS DOUBLE)) THEN NULL ELSE try_cast(trim(fl_bounce) AS DOUBLE) END) = 1 THEN 1 WHEN (CASE WHEN (fl_bounce IS NULL OR trim(fl_bounce) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(fl_bounce) AS DOUBLE)) THEN NULL ELSE try_cast(trim(fl_bounce) AS DOUBLE) END) = 0 THEN 0 END)::INTEGER AS fl_bounce,
  (CASE WHEN (CASE WHEN (fl_unresolved IS NULL OR trim(fl_unresolved) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(fl_unresolved) AS DOUBLE)) THEN NULL ELSE try_cast(trim(fl_unresolved) AS DOUBLE) END) = 1 THEN 1 WHEN (CASE WHEN (fl_unresolved IS NULL OR trim(fl_unresolved) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(fl_unresolved) AS DOUBLE)) THEN NULL ELSE try_cast(trim(fl_unresolved) AS DOUBLE) END) = 0 THEN 0 END)::INTEGER AS fl_unresolved,
  (CASE WHEN (CASE WHEN (fl_current_due IS NULL OR trim(fl_current_due) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(fl_current_due) AS DOUBLE)) THEN NULL ELSE try_cast(trim(fl_current_due) AS DOUBLE) END) = 1 THEN 1 WHEN (CASE WHEN (fl_current_due IS NULL OR trim(fl_current_due) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(fl_current_due) AS DOUBLE)) THEN NULL ELSE try_cast(trim(fl_current_due) AS DOUBLE) END) = 0 THEN 0 END)::INTEGER AS fl_current_due,
  (CASE WHEN (CASE WHEN (fl_bounce_tp3 IS NULL OR trim(fl_bounce_tp3) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(fl_bounce_tp3) AS DOUBLE)) THEN NULL ELSE try_cast(trim(fl_bounce_tp3) AS DOUBLE) END) = 1 THEN 1 WHEN (CASE WHEN (fl_bounce_tp3 IS NULL OR trim(fl_bounce_tp3) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(fl_bounce_tp3) AS DOUBLE)) THEN NULL ELSE try_cast(trim(fl_bounce_tp3) AS DOUBLE) END) = 0 THEN 0 END)::INTEGER AS fl_bounce_tp3,
  (CASE WHEN (CASE WHEN (fl_bounce_tp5 IS NULL OR trim(fl_bounce_tp5) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(fl_bounce_tp5) AS DOUBLE)) THEN NULL ELSE try_cast(trim(fl_bounce_tp5) AS DOUBLE) END) = 1 THEN 1 WHEN (CASE WHEN (fl_bounce_tp5 IS NULL OR trim(fl_bounce_tp5) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(fl_bounce_tp5) AS DOUBLE)) THEN NULL ELSE try_cast(trim(fl_bounce_tp5) AS DOUBLE) END) = 0 THEN 0 END)::INTEGER AS fl_bounce_tp5,
  (CASE
    WHEN extracted_at IS NULL OR trim(extracted_at) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL
    WHEN regexp_full_match(trim(extracted_at), '\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2})?)?') THEN coalesce(
      try_strptime(replace(trim(extracted_at), 'T', ' '), '%Y-%m-%d %H:%M:%S'), try_strptime(replace(trim(extracted_at), 'T', ' '), '%Y-%m-%d %H:%M'), try_strptime(trim(extracted_at), '%Y-%m-%d'))
    WHEN regexp_full_match(trim(extracted_at), '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?') THEN coalesce(
      try_strptime(trim(extracted_at), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(extracted_at), '%m/%d/%Y %H:%M'), try_strptime(trim(extracted_at), '%m/%d/%Y'),
      try_strptime(trim(extracted_at), '%d/%m/%Y %H:%M:%S'), try_strptime(trim(extracted_at), '%d/%m/%Y %H:%M'), try_strptime(trim(extracted_at), '%d/%m/%Y'))
    WHEN regexp_full_match(trim(extracted_at), '\d{1,2} [A-Za-z]{3} \d{4}') THEN try_strptime(trim(extracted_at), '%d %b %Y')
    WHEN regexp_full_match(trim(extracted_at), '[A-Za-z]{3} \d{1,2}, \d{4}') THEN try_strptime(trim(extracted_at), '%b %d, %Y')
    WHEN regexp_full_match(trim(extracted_at), '\d{8}') THEN try_strptime(trim(extracted_at), '%Y%m%d')
    WHEN regexp_full_match(trim(extracted_at), '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(trim(extracted_at), '%Y/%m/%d')
  END)::TIMESTAMP AS extracted_at
FROM (SELECT * FROM due_uploads QUALIFY row_number() OVER (PARTITION BY source_file, line_number) = 1)
