"""Readers for snapshots, the web order store, order requests and incoming order files."""
