"""Batch jobs that refresh the lake and build the models from it."""
