WITH points AS (
  SELECT DISTINCT scorecard, pd AS threshold, (sum(label) OVER falling)::BIGINT AS tp,
         (sum(1 - label) OVER falling)::BIGINT AS fp,
         tp / nullif(sum(label) OVER card, 0) AS recall,
         fp / nullif(sum(1 - label) OVER card, 0) AS false_positive_rate,
         tp / (tp + fp) AS "precision", 2 * tp / (tp + fp + sum(label) OVER card) AS f1
  FROM {{rated}}
  WINDOW card AS (PARTITION BY scorecard), falling AS (PARTITION BY scorecard ORDER BY pd DESC))
SELECT *, row_number() OVER (PARTITION BY scorecard ORDER BY f1 DESC, threshold DESC) = 1 AS best
FROM points
