"""Tables, CSV and landed files, stream sources and sinks, run log and registry storage."""
