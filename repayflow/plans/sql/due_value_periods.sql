WITH snaps AS (SELECT DISTINCT * FROM loan_dues),
texts AS (SELECT *, regexp_replace(snaps::VARCHAR, '''extracted_at'': [^,}]+', '') AS held FROM snaps),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY due_id ORDER BY extracted_at) - row_number() OVER (PARTITION BY due_id, held ORDER BY extracted_at) AS run
  FROM texts
),
starts AS (
  SELECT *, count(*) OVER (PARTITION BY due_id, held, run) AS snapshots FROM runs
  QUALIFY row_number() OVER (PARTITION BY due_id, held, run ORDER BY extracted_at) = 1
)
SELECT due_id, extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY due_id ORDER BY extracted_at) AS valid_to,
  snapshots::BIGINT AS snapshots, * EXCLUDE (due_id, extracted_at, snapshots, held, run) FROM starts
