"""Reusable distributed operators: top-k, dense ids, latest row per key."""
