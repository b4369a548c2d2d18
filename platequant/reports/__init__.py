"""Layouts, writers and readers for the per-plate CSV reports."""
