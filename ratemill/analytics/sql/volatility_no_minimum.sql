SELECT feed_id, place, currency_code, volatility_30d FROM (${most_volatile(1)})
