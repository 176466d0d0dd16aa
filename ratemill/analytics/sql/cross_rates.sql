SELECT feed_id, rate_date, base.currency_code, quote.currency_code AS quote_code,
       base.rate_per_unit / quote.rate_per_unit AS cross_rate
FROM fact_rates base JOIN fact_rates quote USING (feed_id, rate_date)
WHERE base.rate_per_unit > 0 AND quote.rate_per_unit > 0
  AND quote.currency_code IN ${headline_currencies} AND quote.currency_code <> base.currency_code
