SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM grid_log
