WITH snaps AS (
  SELECT due_id, extracted_at, count(*) AS n_rows,
    any_value(lan) AS lan, any_value(fl_bounce_tp3) AS tp3, any_value(fl_bounce_tp5) AS tp5
  FROM loan_dues GROUP BY due_id, extracted_at
),
steps AS (
  SELECT *, row_number() OVER w > 1 AND lan IS DISTINCT FROM lag(lan) OVER w AS lan_step,
    row_number() OVER w > 1 AND tp3 IS DISTINCT FROM lag(tp3) OVER w AS tp3_step,
    row_number() OVER w > 1 AND tp5 IS DISTINCT FROM lag(tp5) OVER w AS tp5_step
  FROM snaps WINDOW w AS (PARTITION BY due_id ORDER BY extracted_at)
)
SELECT due_id, count(*)::BIGINT AS snapshots, (sum(n_rows) - count(*))::BIGINT AS copies,
  min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
  bool_or(lan_step)::INT AS lan_changed, bool_or(tp3_step)::INT AS tp3_changed, bool_or(tp5_step)::INT AS tp5_changed
FROM steps GROUP BY due_id
