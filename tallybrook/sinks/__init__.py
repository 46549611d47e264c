"""Idempotent sinks: output tables that stay correct when a micro-batch is written twice."""
