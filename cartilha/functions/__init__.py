"""Scalar column expressions built from Spark functions."""
