"""Analyses of the activity tables, grouped by subject.

Each package contains modules of DataFrame transformations, a ``queries`` module that binds them to
a store folder, and a ``sql`` module with equivalent DuckDB queries used as a reference in tests.
"""
