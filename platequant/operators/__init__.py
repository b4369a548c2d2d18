"""Plate analysis steps, each implemented as a DataFrame transformation.

Steps that operate on groups of rows take a ``grouping`` strategy. The default suits plates of typical size;
``platequant.plans.plates`` selects a strategy per plate.
"""
