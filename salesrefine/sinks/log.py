"""Log job metrics through the standard ``salesrefine`` logger."""

import logging
from typing import Any

logger = logging.getLogger("salesrefine")

Metrics = dict[str, Any]


def report(label: str, metrics: Metrics, level: int = logging.INFO) -> Metrics:
    """Log a job's metrics and return them unchanged."""
    logger.log(
        level,
        "%s: %s",
        label,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return metrics
