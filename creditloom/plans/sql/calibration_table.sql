SELECT scorecard, least(floor(10 * pd), 9)::BIGINT AS band, count(*) AS loans,
       sum(label)::BIGINT AS defaults, avg(pd) AS mean_pd, avg(label) AS default_rate,
       avg((pd - label) ** 2) AS brier,
       avg(-ln(greatest(if(label = 1, pd, 1 - pd), 1e-15))) AS log_loss
FROM {{rated}}
GROUP BY scorecard, band
