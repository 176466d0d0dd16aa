SELECT * FROM (${covered_rows}) QUALIFY rate_date = max(rate_date) OVER (PARTITION BY selection_id)
