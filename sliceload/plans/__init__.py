"""End-to-end load jobs composed of sources, operators and sinks. These modify stored tables."""
