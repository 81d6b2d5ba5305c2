"""Scheduled runs that chain the operators and write their outputs."""
