"""Sources and sinks: stored tables, landed sheets, the study file."""
