WITH cur AS (SELECT * FROM loan_dues QUALIFY row_number() OVER (PARTITION BY due_id ORDER BY extracted_at DESC) = 1),
loans AS (
  SELECT lan, bureau_bucket, least(default_date, write_off_date) IS NOT NULL AS failed,
    greatest(0, date_diff('day', due_date::DATE, coalesce(least(default_date, write_off_date)::DATE, DATE '2025-06-30')))::INT AS duration
  FROM (SELECT * FROM cur WHERE due_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY lan ORDER BY due_date, due_id) = 1) JOIN loan_outcomes USING (lan)
),
steps AS (
  SELECT f.bureau_bucket, f.days, count(*) AS at_risk, count(*) FILTER (WHERE failed AND duration = f.days) AS defaults
  FROM (SELECT DISTINCT bureau_bucket, duration AS days FROM loans WHERE failed) f
  JOIN loans l ON l.bureau_bucket IS NOT DISTINCT FROM f.bureau_bucket AND l.duration >= f.days GROUP BY ALL
)
SELECT bureau_bucket, days, at_risk::BIGINT AS at_risk, defaults::BIGINT AS defaults,
  product(1 - defaults / at_risk) OVER (PARTITION BY bureau_bucket ORDER BY days) AS survival FROM steps
