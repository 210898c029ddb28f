-- The replay_log_rebuild result once the whole log is read: the state of the whole log.
-- include: latest_per_key
SELECT * FROM latest_per_key
