WITH days AS (
    SELECT feed_id, requested_date,
           2 * row_number() OVER (PARTITION BY feed_id ORDER BY requested_date)
               <= count(*) OVER (PARTITION BY feed_id) AS in_first_half
    FROM (${load_calendar})
),
answers AS (FROM (${parse_rates}) SEMI JOIN (${last_attempts}) USING (batch_seq)),
first_rates AS (
    FROM answers
    SEMI JOIN (FROM days WHERE in_first_half) USING (feed_id, requested_date)
    SEMI JOIN (${pending_dates}) USING (feed_id, requested_date)
),
halfway AS (${merged_facts(fact_rates, first_rates, requested_date)}),
left_over AS (
    SELECT feed_id, requested_date FROM days EXCEPT SELECT feed_id, rate_date FROM halfway
),
second_rates AS (FROM answers SEMI JOIN left_over USING (feed_id, requested_date)),
finished AS (${merged_facts(halfway, second_rates, requested_date)})
SELECT w.feed_id,
       (SELECT count(DISTINCT requested_date) FROM first_rates WHERE feed_id = w.feed_id)
           AS loaded_first,
       n - (SELECT count(*) FROM left_over WHERE feed_id = w.feed_id) AS present_second,
       (SELECT count(DISTINCT requested_date) FROM second_rates WHERE feed_id = w.feed_id)
           AS loaded_second,
       (SELECT count(*) FROM finished WHERE feed_id = w.feed_id) AS fact_rows,
       (SELECT coalesce(sum(rate), 0) FROM finished WHERE feed_id = w.feed_id)::DECIMAL(28, 4)
           AS rate_sum
FROM (SELECT feed_id, count(*) AS n FROM days GROUP BY feed_id) w
