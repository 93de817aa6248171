"""Readers and writers: declared raw schemas, table scans, JDBC, snapshots and exports."""
