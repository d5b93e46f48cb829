-- Each application once, with NaN as null.
SELECT DISTINCT
       CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan' THEN NULL
            ELSE COLUMNS(*) END
FROM loan_applications
