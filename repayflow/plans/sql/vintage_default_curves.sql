WITH current AS (SELECT * FROM loan_dues QUALIFY row_number() OVER (PARTITION BY due_id ORDER BY extracted_at DESC) = 1),
loans AS (
  SELECT lan, date_trunc('month', min(due_date))::DATE AS vintage, date_trunc('month', min(least(default_date, write_off_date)))::DATE AS ended
  FROM current JOIN loan_outcomes USING (lan) WHERE due_date IS NOT NULL GROUP BY lan
),
grid AS (
  SELECT vintage, unnest(range(date_diff('month', vintage, DATE '2025-06-01') + 1))::INT AS months_since FROM (SELECT DISTINCT vintage FROM loans)
)
SELECT vintage, months_since, count(*)::BIGINT AS loans,
  count(*) FILTER (WHERE ended <= vintage + to_months(months_since))::BIGINT AS defaulted,
  count(*) FILTER (WHERE ended <= vintage + to_months(months_since)) / count(*) AS default_rate
FROM grid JOIN loans USING (vintage) GROUP BY ALL
