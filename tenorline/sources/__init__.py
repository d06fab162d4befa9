"""Data sources and sinks: input directories, the keyed store, the graph and exports."""
