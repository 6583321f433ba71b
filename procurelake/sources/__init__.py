"""Sources and sinks: raw feeds, warehouse tables, CSV landing."""
