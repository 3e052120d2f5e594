SELECT DISTINCT 'due_uploads' AS table_name, source_file, line_number, 'due_date' AS column_name, due_date AS date_text FROM due_uploads WHERE NOT (due_date IS NULL OR trim(due_date) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) AND (CASE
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
  END)::TIMESTAMP IS NULL
UNION ALL
SELECT DISTINCT 'due_uploads' AS table_name, source_file, line_number, 'extracted_at' AS column_name, extracted_at AS date_text FROM due_uploads WHERE NOT (extracted_at IS NULL OR trim(extracted_at) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) AND (CASE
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
  END)::TIMESTAMP IS NULL
UNION ALL
SELECT DISTINCT 'contact_uploads' AS table_name, source_file, line_number, 'created_at' AS column_name, created_at AS date_text FROM contact_uploads WHERE NOT (created_at IS NULL OR trim(created_at) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')) AND (CASE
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
  END)::TIMESTAMP IS NULL
