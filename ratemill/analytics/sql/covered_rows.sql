SELECT * FROM selections JOIN (${rates_with_change}) USING (feed_id)
WHERE (start_date IS NULL OR rate_date >= start_date)
  AND (end_date IS NULL OR rate_date <= end_date)
  AND (codes IS NULL OR len(codes) = 0 OR list_contains(codes, currency_code))
