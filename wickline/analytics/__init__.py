"""Market business logic implemented as DataFrame transformations.

The functions accept DataFrames from any source: input files, warehouse tables or a JDBC read.
"""
