"""Warehouse load, report and incremental refresh plans built from the operators."""
