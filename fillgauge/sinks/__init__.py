"""Output sinks: warehouse tables, report files and SQL databases."""
