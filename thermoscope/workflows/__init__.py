"""Batch entry points that take their inputs as DataFrames and write to given locations."""
