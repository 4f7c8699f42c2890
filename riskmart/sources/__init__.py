"""Sources and sinks: the delivered tables, the single-quote CSV dialect, CSV export and
bulk load, and versioned table publishing."""
