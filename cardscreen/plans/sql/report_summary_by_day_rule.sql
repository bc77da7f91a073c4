{fraud_report}
SELECT report_dt, event_type, count(*) AS hits, count(DISTINCT (passport, fio, phone)) AS people
FROM report GROUP BY report_dt, event_type
