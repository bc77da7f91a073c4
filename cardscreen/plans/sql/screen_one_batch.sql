{fraud_report}
SELECT * FROM report WHERE report_dt = TIMESTAMP '2024-05-11 00:00:00'
