"""Readers and validators for the clustering workload's inputs."""
