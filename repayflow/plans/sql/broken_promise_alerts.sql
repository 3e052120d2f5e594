WITH con AS (SELECT DISTINCT contact_id, lan, created_at, loaded_at, disp_outcome, disp_outcome_date FROM collection_contacts),
promises AS (
  SELECT *, greatest((disp_outcome_date::DATE + 1)::TIMESTAMP, loaded_at) AS alert_at FROM con
  WHERE disp_outcome = 'PTP' AND lan IS NOT NULL AND created_at IS NOT NULL AND disp_outcome_date IS NOT NULL
),
known AS (
  SELECT p.contact_id, p.lan, p.created_at, p.disp_outcome_date, p.alert_at, min(c.loaded_at) AS cleared_at
  FROM promises p LEFT JOIN con c ON c.lan = p.lan AND c.disp_outcome = 'PAID' AND c.created_at > p.created_at AND c.created_at::DATE <= p.disp_outcome_date::DATE
  GROUP BY ALL
)
SELECT * FROM known WHERE (cleared_at IS NULL OR cleared_at > alert_at) AND alert_at <= (SELECT max(loaded_at) FROM collection_contacts)
