"""Definitions of the source entities and all input and output tables."""
