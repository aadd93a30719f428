"""fleetpulse: vehicle-telemetry analytics on Apache Spark.

Raw sensor messages (keyed JSON) are decoded into readings, enriched with the
car, model and color dimensions, screened by three alert rules (speeding,
wrong gear, over-revving) and summarised over sliding event-time windows.
Every step is a plain ``DataFrame -> DataFrame`` transform, so the same code
serves batch tables and Structured Streaming queries.
"""

from fleetpulse.model import AlertRules, WindowSpec

__all__ = ["AlertRules", "WindowSpec"]
