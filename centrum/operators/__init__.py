"""Distributed operators: assignment, statistics, drift and silhouettes."""
