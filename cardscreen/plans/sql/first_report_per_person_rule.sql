{fraud_report}
SELECT event_type, passport, fio, phone, min(event_dt) AS first_event, min(report_dt) AS first_report,
       max(report_dt) AS last_report, count(DISTINCT report_dt) AS runs
FROM report GROUP BY event_type, passport, fio, phone
