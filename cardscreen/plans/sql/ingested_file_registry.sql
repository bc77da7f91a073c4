SELECT file_name, kind,
       CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%d%m%Y') AS DATE) AS business_date,
       count(*) AS line_count
FROM (SELECT file_name, 'transactions' AS kind FROM txn_files
      UNION ALL SELECT file_name, 'passport_blacklist' FROM blacklist_snapshots
      UNION ALL SELECT file_name, 'terminals' FROM terminal_snapshots) t
GROUP BY file_name, kind
