SELECT * REPLACE ((CASE WHEN grade SIMILAR TO '[A-G]' THEN ascii(grade) - 64 END)::BIGINT AS grade)
FROM loans
