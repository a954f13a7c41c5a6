"""Readers and writers for data folders, landed CSV files, versioned tables and databases."""
