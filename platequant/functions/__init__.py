"""Scalar functions for the assay, all built from native Spark column expressions."""
