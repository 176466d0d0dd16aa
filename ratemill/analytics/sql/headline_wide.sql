SELECT feed_id, rate_date,
       max(rate_per_unit) FILTER (currency_code = 'USD') AS usd,
       max(rate_per_unit) FILTER (currency_code = 'EUR') AS eur,
       max(rate_per_unit) FILTER (currency_code = 'RUB') AS rub,
       max(rate_per_unit) FILTER (currency_code = 'GBP') AS gbp,
       max(rate_per_unit) FILTER (currency_code = 'CNY') AS cny
FROM fact_rates
WHERE currency_code IN ${headline_currencies}
GROUP BY ALL
