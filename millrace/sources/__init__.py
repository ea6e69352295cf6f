"""Data sources and sinks: stages, file formats, loaders and tables."""
