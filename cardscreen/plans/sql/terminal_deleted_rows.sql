WITH RECURSIVE {terminal_history}
SELECT snapshot_date, terminal_id, terminal_type, terminal_city, terminal_address FROM te_changes WHERE status = 'deleted'
