cur AS (
  SELECT * FROM loan_dues
  QUALIFY row_number() OVER (PARTITION BY due_id ORDER BY extracted_at DESC) = 1
),
con AS (
  SELECT * FROM collection_contacts
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at) = 1
),
dseq AS (
  SELECT *,
    (CASE WHEN due_level_tenor_type = 'PL only' THEN 1 ELSE 0 END)::INT AS is_pl,
    row_number() OVER (PARTITION BY lan ORDER BY due_date ASC NULLS LAST, due_id) AS rn,
    lag(due_date) OVER (PARTITION BY lan ORDER BY due_date ASC NULLS LAST, due_id) AS prev_t
  FROM cur WHERE lan IS NOT NULL
),
druns AS (
  SELECT *,
    rn - row_number() OVER (PARTITION BY lan, is_pl ORDER BY due_date ASC NULLS LAST, due_id) AS grp
  FROM dseq
),
dstreak AS (
  SELECT *,
    CAST(floor((epoch_us(due_date) - epoch_us(prev_t)) / 86400000000.0) AS BIGINT) AS time_since_last_due,
    CASE WHEN is_pl = 1 THEN row_number() OVER (PARTITION BY lan, is_pl, grp ORDER BY rn) ELSE 0 END AS current_pl_streak,
    CASE WHEN is_pl = 1 AND rn = max(rn) OVER (PARTITION BY lan, is_pl, grp) THEN 1 ELSE 0 END AS is_pl_streak_end
  FROM druns
),
cgap AS (
  SELECT *,
    CAST(floor((epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY lan ORDER BY created_at ASC NULLS LAST, contact_id))) / 86400000000.0) AS BIGINT) AS time_since_last_contact
  FROM con WHERE lan IS NOT NULL
),
cchan AS (
  SELECT contact_id,
    CAST(floor((epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY lan, type ORDER BY created_at ASC NULLS LAST, contact_id))) / 86400000000.0) AS BIGINT) AS gap
  FROM con WHERE lan IS NOT NULL AND type IN ('CALL', 'SMS', 'DISPOSITION')
),
cfull AS (
  SELECT g.*,
    CASE WHEN g.type = 'CALL' THEN h.gap END AS time_since_last_call,
    CASE WHEN g.type = 'SMS' THEN h.gap END AS time_since_last_sms,
    CASE WHEN g.type = 'DISPOSITION' THEN h.gap END AS time_since_last_disposition_event
  FROM cgap g LEFT JOIN cchan h USING (contact_id)
),
wins AS (
  SELECT lower(strftime(ws, '%b_%y')) AS window_key, ws AS window_start,
    CAST(ws + INTERVAL 12 MONTH - INTERVAL 1 DAY AS DATE) AS window_end
  FROM (SELECT CAST(DATE '2023-09-05' + to_months(CAST(i AS INTEGER)) AS DATE) AS ws FROM range(6) t(i))
),
