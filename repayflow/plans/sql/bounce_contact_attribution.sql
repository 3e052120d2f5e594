WITH cur AS (SELECT * FROM loan_dues QUALIFY row_number() OVER (PARTITION BY due_id ORDER BY extracted_at DESC) = 1),
con AS (SELECT DISTINCT contact_id, lan, created_at, type FROM collection_contacts),
pairs AS (
  SELECT due_id, type, cur.lan, due_date, fl_bounce_tp3, pow(2, -(epoch_us(due_date) - epoch_us(created_at)) / (7 * 86400e6)) AS weight
  FROM cur JOIN con ON cur.lan = con.lan AND created_at BETWEEN due_date - INTERVAL 14 DAY AND due_date
),
shares AS (SELECT due_id, type, lan, due_date, fl_bounce_tp3, count(*)::BIGINT AS contacts, sum(weight) AS weight FROM pairs GROUP BY ALL)
SELECT * EXCLUDE weight, weight / sum(weight) OVER (PARTITION BY due_id) AS credit FROM shares
