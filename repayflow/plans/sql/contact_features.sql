WITH
-- @views
agg AS (
  SELECT lan,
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
  FROM cfull GROUP BY lan
)
SELECT *,
  CASE WHEN total_contacts = 0 THEN 0.0 ELSE call_count / total_contacts END AS call_frequency,
  CASE WHEN total_contacts = 0 THEN 0.0 ELSE sms_count / total_contacts END AS sms_frequency,
  CASE WHEN total_contacts = 0 THEN 0.0 ELSE field_count / total_contacts END AS field_frequency,
  (CASE WHEN call_count = 0 AND field_count = 0 THEN 1 ELSE 0 END)::INT AS is_message_only
FROM agg
