SELECT feed_id, fetched_at::DATE AS fetch_date, count(*) AS requests,
       count(fetch_error) AS fetch_errors,
       count(*) FILTER (fetch_error IS NULL AND elements IS NULL) AS bad_bodies,
       count(*) FILTER (fetch_error IS NULL AND elements = 0) AS empty_bodies,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT *, ${array_length(body)} AS elements FROM payloads)
GROUP BY ALL
