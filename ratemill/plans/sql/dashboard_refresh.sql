SELECT dataset, selection_id, count(*) AS row_count, count(DISTINCT currency_code) AS currencies
FROM (
    SELECT 'kpi_cards' AS dataset, selection_id, currency_code FROM (${kpi_cards})
    UNION ALL SELECT 'selection_movers', selection_id, currency_code FROM (${selection_movers})
    UNION ALL SELECT 'selection_history', selection_id, currency_code FROM (${selection_history})
    UNION ALL SELECT 'selection_indexed', selection_id, currency_code FROM (${selection_indexed})
    UNION ALL SELECT 'selection_change', selection_id, currency_code FROM (${selection_change})
)
GROUP BY ALL
