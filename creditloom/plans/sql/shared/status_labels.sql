-- The known statuses. Open ones have no label.
SELECT loan_status, CAST(label AS BIGINT) AS label
FROM (VALUES ('Current', NULL), ('In Grace Period', NULL), ('Late (16-30 days)', 1),
             ('Late (31-120 days)', 1), ('Charged Off', 1), ('Fully Paid', 0))
     AS statuses(loan_status, label)
