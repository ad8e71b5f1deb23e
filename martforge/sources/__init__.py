"""Sources and sinks: declared-schema scans, feed conformance and table writes."""
