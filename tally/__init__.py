"""tally: Spark jobs for web-visit logs, job vacancies, tagged posts and device telemetry.

The library is a set of ``DataFrame -> DataFrame`` transforms (``tally.plans``),
column expressions (``tally.functions``), reusable distributed operators
(``tally.operators``), readers and writers (``tally.sources``) and Structured
Streaming jobs (``tally.streaming``). Library code never sets a master, never
collects data to the driver and uses no row-at-a-time Python UDFs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
