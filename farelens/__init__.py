"""Spark jobs for airline market analytics on a 10% ticket sample."""

from farelens.settings import FlowLimits, PruningLimits, ReportLimits, Settings

__all__ = ["FlowLimits", "PruningLimits", "ReportLimits", "Settings"]
