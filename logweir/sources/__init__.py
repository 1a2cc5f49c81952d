"""Data sources and sinks: brokers, log files, the log store and search clusters."""
