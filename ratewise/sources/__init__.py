"""Sources and sinks: raw export lines, rating sheets, the event log, JSON reports."""
