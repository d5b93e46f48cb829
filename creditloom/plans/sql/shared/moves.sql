-- Each loan's status at the start and at the end of each month from January 2024 to March 2025.
WITH statuses AS (
  SELECT book.loan_id, grade, instant,
         if(report.utc IS NULL, book.loan_status, report.loan_status) AS loan_status
  FROM (SELECT * FROM loans, generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-04-01',
                                             INTERVAL 1 MONTH) AS months(instant)) AS book
  ASOF LEFT JOIN {{counted}} AS report ON book.loan_id = report.loan_id AND instant > report.utc)
SELECT grade, instant::DATE AS month, coalesce(known.loan_status, 'Unknown') AS from_status,
       lead(from_status) OVER (PARTITION BY loan_id ORDER BY instant) AS to_status
FROM statuses LEFT JOIN {{status_labels}} AS known ON known.loan_status = statuses.loan_status
QUALIFY to_status IS NOT NULL
