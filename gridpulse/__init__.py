"""gridpulse: smart-meter and grid-stress analytics on Apache Spark.

The library turns raw meter readings and operational tables into hourly zone
load, day-ahead forecasts with uncertainty bands, backtests, stress events and
household recommendations.  Every operator is a plain ``DataFrame -> DataFrame``
function that handles all zones (and, where it matters, all origin days) in a
single Spark plan; reads and writes live at the edges in :mod:`gridpulse.sources`
and the runnable jobs in :mod:`gridpulse.plans.jobs`.
"""

__all__ = ["config", "session"]
