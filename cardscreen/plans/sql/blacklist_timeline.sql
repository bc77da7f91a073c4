SELECT passport, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT snapshot_date) AS snapshots, count(DISTINCT date) AS listing_dates,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM blacklist_snapshots WHERE passport IS NOT NULL) AS still_listed
FROM blacklist_snapshots WHERE passport IS NOT NULL GROUP BY passport
