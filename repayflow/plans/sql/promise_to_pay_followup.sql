WITH c AS (SELECT DISTINCT contact_id, lan, created_at, disp_outcome, disp_outcome_date FROM collection_contacts),
paid AS (SELECT lan, created_at AS paid_at FROM c WHERE disp_outcome = 'PAID'),
found AS (
  SELECT p.contact_id, p.lan, p.created_at, p.disp_outcome_date, min(paid_at) AS paid_at
  FROM c p LEFT JOIN paid ON paid.lan = p.lan AND paid_at > p.created_at AND paid_at::DATE <= p.disp_outcome_date::DATE
  WHERE disp_outcome = 'PTP' AND p.lan IS NOT NULL AND p.created_at IS NOT NULL AND disp_outcome_date IS NOT NULL
  GROUP BY ALL
)
SELECT *, CASE WHEN paid_at IS NOT NULL THEN 1
  WHEN disp_outcome_date::DATE < (SELECT max(created_at)::DATE FROM collection_contacts) THEN 0 END AS kept
FROM found
