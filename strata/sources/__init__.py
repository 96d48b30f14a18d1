"""Sources and sinks: landing audits, feed file readers and table storage."""
