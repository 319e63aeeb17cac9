"""The analyses, as functions from DataFrames to DataFrames. They never read paths."""
