"""Table readers, CSV line parsing sources and report sinks."""
