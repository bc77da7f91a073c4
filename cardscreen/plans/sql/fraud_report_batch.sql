{fraud_report}
SELECT * FROM report
