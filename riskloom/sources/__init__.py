"""Sources and sinks: stored tables, framed messages, bronze and versioned marts."""
