"""Writers: the message log, with partitions and offsets, and bounded retries for sink writes."""
