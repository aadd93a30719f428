"""Named jobs over a folder of telemetry tables.

Every job is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` (``<folder>/<table>.parquet``) and returns a
lazily evaluated result. The modules group them by purpose:

- ``core``: decoding, enrichment, detection and the window metrics;
- ``fleet``: the dimension snapshots and their checks;
- ``quality``: data-quality reports on the raw topic;
- ``reports``: alert and fleet reports;
- ``lateness``: what the streaming counter keeps under its watermark;
- ``behaviour``: per-car sessions, speeding episodes and driver profiles;
- ``approx``: sketch-based summaries;
- ``streams``: the Structured Streaming jobs, run to completion.
"""
