WITH
-- @views
wcur AS (
  SELECT w.window_key, w.window_start, w.window_end, c.*
  FROM cur c JOIN wins w ON CAST(c.due_date AS DATE) BETWEEN w.window_start AND w.window_end
),
wcon AS (
  SELECT w.window_key, w.window_start, w.window_end, c.*
  FROM con c JOIN wins w ON CAST(c.created_at AS DATE) BETWEEN w.window_start AND w.window_end
),
wdseq AS (
  SELECT *,
    (CASE WHEN due_level_tenor_type = 'PL only' THEN 1 ELSE 0 END)::INT AS is_pl,
    row_number() OVER (PARTITION BY window_key, lan ORDER BY due_date ASC NULLS LAST, due_id) AS rn,
    lag(due_date) OVER (PARTITION BY window_key, lan ORDER BY due_date ASC NULLS LAST, due_id) AS prev_t
  FROM wcur WHERE lan IS NOT NULL
),
wdruns AS (
  SELECT *,
    rn - row_number() OVER (PARTITION BY window_key, lan, is_pl ORDER BY due_date ASC NULLS LAST, due_id) AS grp
  FROM wdseq
),
wdstreak AS (
  SELECT *,
    CAST(floor((epoch_us(due_date) - epoch_us(prev_t)) / 86400000000.0) AS BIGINT) AS time_since_last_due,
    CASE WHEN is_pl = 1 THEN row_number() OVER (PARTITION BY window_key, lan, is_pl, grp ORDER BY rn) ELSE 0 END AS current_pl_streak,
    CASE WHEN is_pl = 1 AND rn = max(rn) OVER (PARTITION BY window_key, lan, is_pl, grp) THEN 1 ELSE 0 END AS is_pl_streak_end
  FROM wdruns
),
wcgap AS (
  SELECT *,
    CAST(floor((epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY window_key, lan ORDER BY created_at ASC NULLS LAST, contact_id))) / 86400000000.0) AS BIGINT) AS time_since_last_contact
  FROM wcon WHERE lan IS NOT NULL
),
wcchan AS (
  SELECT window_key, contact_id,
    CAST(floor((epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY window_key, lan, type ORDER BY created_at ASC NULLS LAST, contact_id))) / 86400000000.0) AS BIGINT) AS gap
  FROM wcon WHERE lan IS NOT NULL AND type IN ('CALL', 'SMS', 'DISPOSITION')
),
wcfull AS (
  SELECT g.*,
    CASE WHEN g.type = 'CALL' THEN h.gap END AS time_since_last_call,
    CASE WHEN g.type = 'SMS' THEN h.gap END AS time_since_last_sms,
    CASE WHEN g.type = 'DISPOSITION' THEN h.gap END AS time_since_last_disposition_event
  FROM wcgap g LEFT JOIN wcchan h USING (window_key, contact_id)
),
agg AS (
  SELECT window_key, window_start, window_end, lan,
    count(*) FILTER (WHERE type = 'CALL')::BIGINT AS call_count,
    count(*) FILTER (WHERE type = 'SMS')::BIGINT AS sms_count,
    count(*) FILTER (WHERE type = 'DISPOSITION')::BIGINT AS field_count,
    count(type)::BIGINT AS total_contacts,
    count(*) FILTER (WHERE contact_category = 'answered/contactable')::BIGINT AS answered,
    count(*) FILTER (WHERE contact_category = 'not answered/uncontactable')::BIGINT AS not_answered,
    count(*) FILTER (WHERE response_sentiment = 'positive response')::BIGINT AS pos_response,
    count(*) FILTER (WHERE response_sentiment = 'negative response')::BIGINT AS neg_response,
    count(*) FILTER (WHERE response_sentiment = 'neutral response')::BIGINT AS neu_response,
    count(*) FILTER (WHERE response_sentiment = 'unclassified_response_sentiment')::BIGINT AS unknown_response,
    avg(time_since_last_call) AS avg_time_between_calls,
    avg(time_since_last_sms) AS avg_time_between_sms,
    avg(time_since_last_disposition_event) AS avg_time_between_field,
    avg(time_since_last_contact) AS avg_time_between_all,
    avg(CASE WHEN isnan(call_duration) THEN NULL ELSE call_duration END) AS avg_call_duration
  FROM wcfull GROUP BY window_key, window_start, window_end, lan
)
SELECT *,
  CASE WHEN total_contacts = 0 THEN 0.0 ELSE call_count / total_contacts END AS call_frequency,
  CASE WHEN total_contacts = 0 THEN 0.0 ELSE sms_count / total_contacts END AS sms_frequency,
  CASE WHEN total_contacts = 0 THEN 0.0 ELSE field_count / total_contacts END AS field_frequency,
  (CASE WHEN call_count = 0 AND field_count = 0 THEN 1 ELSE 0 END)::INT AS is_message_only
FROM agg
