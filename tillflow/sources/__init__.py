"""Readers and writers for the shop's tables and logs, published snapshots, cache documents and exchange files."""
