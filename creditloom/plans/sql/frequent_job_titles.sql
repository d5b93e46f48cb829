SELECT title, (sum(count(*)) OVER ())::BIGINT AS titled_loans, count(*) AS loans_estimate
FROM (SELECT translate(trim(emp_title, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                       'abcdefghijklmnopqrstuvwxyz') AS title FROM loans)
WHERE title <> ''
GROUP BY title
QUALIFY 200 * loans_estimate >= titled_loans
