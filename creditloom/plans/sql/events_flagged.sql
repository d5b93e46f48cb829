SELECT *, (nullif(months_since_last_delinq, 'NaN') IS NOT NULL)::BIGINT AS ever_delinquent,
       (nullif(months_since_90d_late, 'NaN') IS NOT NULL)::BIGINT AS ever_90d_late
FROM loans
