"""Output sinks: the message store, quarantine tables and dumps."""
