-- The loan book with NaN as null.
SELECT CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan' THEN NULL
            ELSE COLUMNS(*) END
FROM loans
