"""Cluster utilities for handling data skew and managing shared scratch storage."""
