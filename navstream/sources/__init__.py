"""Sources and sinks: stored tables, edge files, dump files, the message topic and the raw and session tables."""
