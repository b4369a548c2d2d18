"""Batch jobs that read folders or tables and write output files and tables."""
