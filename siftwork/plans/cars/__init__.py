"""Profiling and modelling a table of vehicle measurements."""
