"""Table sources and sinks: input directories, the warehouse and the cluster's shared directory."""
