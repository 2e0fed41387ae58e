"""Sources and sinks: the raw object store, the chart API and warehouse tables."""
