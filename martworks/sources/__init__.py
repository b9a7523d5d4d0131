"""Sources and sinks: table loading, landing scans, JDBC and file outputs."""
