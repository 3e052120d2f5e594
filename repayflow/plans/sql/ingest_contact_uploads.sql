SELECT source_file, line_number,
  (CASE WHEN try_cast(trim(contact_id) AS DECIMAL(38,6)) = floor(try_cast(trim(contact_id) AS DECIMAL(38,6))) THEN try_cast(try_cast(trim(contact_id) AS DECIMAL(38,6)) AS BIGINT) END) AS contact_id,
  (CASE WHEN try_cast(trim(lan) AS DECIMAL(38,6)) = floor(try_cast(trim(lan) AS DECIMAL(38,6))) THEN try_cast(try_cast(trim(lan) AS DECIMAL(38,6)) AS BIGINT) END) AS lan,
  (CASE
    WHEN created_at IS NULL OR trim(created_at) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL
    WHEN regexp_full_match(trim(created_at), '\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2})?)?') THEN coalesce(
      try_strptime(replace(trim(created_at), 'T', ' '), '%Y-%m-%d %H:%M:%S'), try_strptime(replace(trim(created_at), 'T', ' '), '%Y-%m-%d %H:%M'), try_strptime(trim(created_at), '%Y-%m-%d'))
    WHEN regexp_full_match(trim(created_at), '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?') THEN coalesce(
      try_strptime(trim(created_at), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(created_at), '%m/%d/%Y %H:%M'), try_strptime(trim(created_at), '%m/%d/%Y'),
      try_strptime(trim(created_at), '%d/%m/%Y %H:%M:%S'), try_strptime(trim(created_at), '%d/%m/%Y %H:%M'), try_strptime(trim(created_at), '%d/%m/%Y'))
    WHEN regexp_full_match(trim(created_at), '\d{1,2} [A-Za-z]{3} \d{4}') THEN try_strptime(trim(created_at), '%d %b %Y')
    WHEN regexp_full_match(trim(created_at), '[A-Za-z]{3} \d{1,2}, \d{4}') THEN try_strptime(trim(created_at), '%b %d, %Y')
    WHEN regexp_full_match(trim(created_at), '\d{8}') THEN try_strptime(trim(created_at), '%Y%m%d')
    WHEN regexp_full_match(trim(created_at), '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(trim(created_at), '%Y/%m/%d')
  END)::TIMESTAMP AS created_at,
  (CASE WHEN (type IS NULL OR trim(type) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL ELSE type END) AS type,
  (CASE WHEN (contact_category IS NULL OR trim(contact_category) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL ELSE contact_category END) AS contact_category,
  (CASE WHEN (response_sentiment IS NULL OR trim(response_sentiment) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL ELSE response_sentiment END) AS response_sentiment,
  (CASE WHEN (disp_source IS NULL OR trim(disp_source) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL ELSE disp_source END) AS disp_source,
  (CASE WHEN (disp_outcome IS NULL OR trim(disp_outcome) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL ELSE disp_outcome END) AS disp_outcome,
  (CASE WHEN (call_duration IS NULL OR trim(call_duration) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) THEN NULL WHEN isnan(try_cast(trim(call_duration) AS DOUBLE)) THEN NULL ELSE try_cast(trim(call_duration) AS DOUBLE) END) AS call_duration
FROM (SELECT * FROM contact_uploads QUALIFY row_number() OVER (PARTITION BY source_file, line_number) = 1)
