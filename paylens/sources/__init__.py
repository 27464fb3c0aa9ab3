"""Schemas, readers and writers for payment files, CSV dumps, JSON messages, stored tables and the insight log."""
