"""Whole plans built from the operators: a refresh, a replay, reports over the sources."""
