"""Reusable DataFrame operators shared by the jobs in ``finspark.plans``."""
