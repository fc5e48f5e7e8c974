"""Line tables, delimited text sources and sinks, and scratch storage."""
