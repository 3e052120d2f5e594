WITH RECURSIVE cur AS (SELECT * FROM loan_dues QUALIFY row_number() OVER (PARTITION BY due_id ORDER BY extracted_at DESC) = 1),
due AS (
  SELECT lan, date_trunc('month', due_date)::DATE AS month, max(coalesce(fl_unresolved = 1, false)) AS unresolved, max(coalesce(fl_bounce = 1, false)) AS bounced
  FROM cur JOIN loan_outcomes USING (lan) WHERE due_date IS NOT NULL GROUP BY ALL
),
loans AS (
  SELECT lan, min(month) AS first, max(month) AS final, min(date_trunc('month', least(default_date, write_off_date)))::DATE AS failed
  FROM due JOIN loan_outcomes USING (lan) GROUP BY lan
),
-- Month after month: a loan without a due takes over its last state, or has ended.
state AS (
  SELECT lan, first AS month, CASE WHEN failed <= first THEN 'default' WHEN unresolved THEN 'unresolved' WHEN bounced THEN 'bounced' ELSE 'clear' END AS state
  FROM loans JOIN due USING (lan) WHERE month = first
  UNION ALL
  SELECT s.lan, (s.month + INTERVAL 1 MONTH)::DATE, CASE
    WHEN failed <= s.month + INTERVAL 1 MONTH THEN 'default' WHEN d.unresolved THEN 'unresolved' WHEN d.bounced THEN 'bounced'
    WHEN d.lan IS NOT NULL THEN 'clear' WHEN s.month >= final AND s.state <> 'unresolved' THEN 'ended' ELSE s.state END
  FROM state s JOIN loans USING (lan) LEFT JOIN due d ON d.lan = s.lan AND d.month = s.month + INTERVAL 1 MONTH
  WHERE s.month < (SELECT max(month) FROM due)
),
names AS (SELECT DISTINCT state FROM state),
moves AS (SELECT state AS a, lead(state) OVER (PARTITION BY lan ORDER BY month) AS b FROM state),
step AS (
  SELECT x.state AS a, y.state AS b,
    coalesce((SELECT count(*) FILTER (WHERE m.b = y.state) / nullif(count(m.b), 0) FROM moves m WHERE m.a = x.state), (x.state = y.state)::INT) AS p
  FROM names x, names y
),
ahead AS (
  SELECT 1 AS n, a, b, p FROM step
  UNION ALL
  SELECT n + 1, a, b, p FROM (SELECT t.n, t.a, s.b, sum(t.p * s.p) AS p FROM ahead t JOIN step s ON t.b = s.a GROUP BY ALL) WHERE n < 12
)
SELECT n::INT AS months_ahead, a AS from_state, b AS to_state, p::DOUBLE AS probability,
  p * (SELECT count(*) FROM state WHERE state = a AND month = (SELECT max(month) FROM due)) AS expected_loans FROM ahead
