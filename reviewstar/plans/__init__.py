"""Logical plans of the models and reports, as functions of DataFrames."""
