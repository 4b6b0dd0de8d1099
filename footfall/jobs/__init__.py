"""End-to-end jobs that read from sources and write to sinks, launched by the CLI."""
