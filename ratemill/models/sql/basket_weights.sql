WITH changes AS (FROM (${known_changes}) WHERE abs(pct_change) <= 20),
aligned AS (
    SELECT feed_id, own.currency_code, own.pct_change AS y, usd.pct_change AS u, eur.pct_change AS e
    FROM changes own JOIN changes usd USING (feed_id, rate_date)
    JOIN changes eur USING (feed_id, rate_date)
    WHERE usd.currency_code = 'USD' AND eur.currency_code = 'EUR'
      AND own.currency_code NOT IN ('USD', 'EUR')
),
fits AS (
    SELECT feed_id, currency_code, count(*) AS observations,
           (regr_slope(y, u) - regr_slope(y, e) * regr_slope(e, u)) / (1 - corr(u, e) ** 2) AS usd,
           (regr_slope(y, e) - regr_slope(y, u) * regr_slope(u, e)) / (1 - corr(u, e) ** 2) AS eur
    FROM aligned
    GROUP BY ALL
    HAVING observations >= 30 AND min(u) < max(u) AND min(e) < max(e) AND abs(corr(u, e)) <= 0.999
)
SELECT feed_id, currency_code, observations,
       if(abs(usd) < 1e-6, 0, usd) AS usd_weight, if(abs(eur) < 1e-6, 0, eur) AS eur_weight
FROM fits
