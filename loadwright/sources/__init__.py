"""Sources and sinks: tables, JSON payloads, workbooks, calendars, SQL text and JDBC."""
