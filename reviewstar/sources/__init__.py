"""Sources and sinks: manifests, landed archives, dump loaders and exports."""
