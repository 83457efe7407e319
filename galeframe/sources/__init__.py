"""Readers that parse raw tables, files and messages into typed rows with canonical column names."""
