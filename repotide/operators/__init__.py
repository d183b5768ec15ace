"""Domain-agnostic DataFrame operators, parameterized by column name.

A period is always keyed by its first day, in a DATE column named ``period``; labels are applied last.
"""
