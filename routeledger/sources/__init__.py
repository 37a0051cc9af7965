"""Sources and sinks: stored tables, export files, workbooks, JDBC and month-partitioned outputs."""
