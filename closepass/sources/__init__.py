"""Sources and sinks: input tables, topics, the remote feed and output tables."""
