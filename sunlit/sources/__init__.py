"""Readers for the raw tables: training readings, uploaded CSV lines, posted records."""
