"""Output sinks: report databases, append-only logs, keyed tables and serving stores."""
