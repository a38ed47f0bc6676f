"""Sources and sinks: stored tables, zip archives, workbooks and report output."""
