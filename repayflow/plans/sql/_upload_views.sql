cur AS (
  SELECT * FROM (
-- @include ingest_due_uploads
  ) WHERE due_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY due_id ORDER BY extracted_at DESC NULLS LAST, source_file DESC, line_number DESC) = 1
),
con AS (
  SELECT * FROM (
-- @include ingest_contact_uploads
  ) WHERE contact_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY source_file DESC, line_number DESC) = 1
),
