"""Batch jobs that modify the warehouse. Each run publishes its changes atomically or not at all."""
