WITH shares AS (
  SELECT "default", count(*) AS size, sum(count(*)) OVER () AS total,
         total - (total + 4) // 5 AS places, places * size // total AS whole,
         places * size % total AS remainder
  FROM {{cohort}} GROUP BY "default"),
quotas AS (
  SELECT *, whole + (row_number() OVER (ORDER BY remainder DESC, "default")
                     <= places - sum(whole) OVER ())::INT AS trained
  FROM shares),
parts AS (
  SELECT 'train' AS split, "default", trained::BIGINT AS loans FROM quotas
  UNION ALL SELECT 'test', "default", (size - trained)::BIGINT FROM quotas)
SELECT *, (sum(loans) OVER part)::BIGINT AS split_loans,
       round_even(sum(loans * "default") OVER part / split_loans * 1000, 0) / 1000 AS default_rate,
       CASE WHEN split = 'train' THEN split_loans / (2 * loans) END AS weight
FROM parts
WINDOW part AS (PARTITION BY split)
