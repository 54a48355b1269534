"""Sources and sinks: the event topic, event files and the partitioned event table."""
