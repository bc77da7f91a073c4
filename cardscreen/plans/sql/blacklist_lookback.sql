{fraud_report},
runs AS (
  SELECT DISTINCT CAST(batch_date + 1 AS TIMESTAMP) AS run FROM lines
  UNION SELECT CAST(snapshot_date + 1 AS TIMESTAMP) FROM blacklist_snapshots
),
people AS (SELECT DISTINCT * FROM ident),
matches AS (
  SELECT v._seq, v.transaction_date, v.amount, v.oper_result, v.report_dt AS own_run, p.passport, p.fio, p.phone,
         b.date AS listing_date, r.run,
         min(r.run) OVER (PARTITION BY v._seq, p.passport, p.fio, p.phone) AS first_run
  FROM valid v JOIN people p ON v.card_num = p.card_num
  JOIN bl_hist b ON b.passport = p.passport AND b.deleted_flg = 0 AND CAST(v.transaction_date AS DATE) <= b.date
  JOIN runs r ON r.run >= v.report_dt AND b.start_dttm <= r.run AND r.run < b.end_dttm
)
SELECT run AS report_dt, passport, fio, phone, listing_date, min(transaction_date) AS event_dt,
       max(transaction_date) AS last_dt, count(*) AS txn_count,
       coalesce(sum(amount) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS success_amount
FROM matches WHERE run = first_run AND run > own_run
GROUP BY run, passport, fio, phone, listing_date
