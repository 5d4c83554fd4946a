"""I/O for JSON directories, line archives, stored tables and scratch storage."""
