SELECT translate(regexp_extract(url, '://([^/?#]*)', 1),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
       count(DISTINCT feed_id) AS feed_count, count(*) AS requests,
       count(fetch_error) AS fetch_errors, 1::BIGINT AS connections,
       (count(*) * 0.7)::DECIMAL(18, 1) AS pause_seconds
FROM (${fetch_pending_days})
WHERE host != ''
GROUP BY host
