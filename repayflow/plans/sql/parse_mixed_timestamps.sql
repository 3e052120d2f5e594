SELECT source_file, line_number, due_date AS due_date_text,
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
  END)::TIMESTAMP AS due_date
FROM (SELECT * FROM due_uploads QUALIFY row_number() OVER (PARTITION BY source_file, line_number) = 1)
