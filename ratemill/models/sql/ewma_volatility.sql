SELECT feed_id, currency_code, rate_date,
       sqrt(list_reduce(
           list(pct_change::DOUBLE ** 2) OVER (
               PARTITION BY feed_id, currency_code ORDER BY rate_date
           ),
           lambda so_far, square: 0.94 * so_far + 0.06 * square
       )) AS ewma_volatility
FROM (${known_changes})
