SELECT * EXCLUDE (emp_title, state, sub_grade, issue_month) FROM loans
