SELECT branch, received_at::DATE AS received_day, count(*) AS message_count,
       count(*) FILTER (delay IS NULL) AS untimed_count,
       count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 86400) AS late_count,
       max(delay) AS max_delay_seconds
FROM ({{till_messages}})
GROUP BY ALL
