"""Listening analytics reports on songs, listeners, traffic and sessions."""
