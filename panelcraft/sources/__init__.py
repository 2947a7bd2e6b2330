"""Sources and sinks: sheet tables, stored datasets and workbooks."""
