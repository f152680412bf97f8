"""zonepulse: ride-request demand by location on Spark.

Requests arrive as comma-separated text lines or as topic records whose value
is one location. The library counts them per location for every 10-second
arrival batch (or any time window), renders the console report, keeps a keyed
table holding each location's latest count, and exports that table as
wide-column cells. Everything is expressed with DataFrame and Structured
Streaming operators so Catalyst plans it and Spark distributes it.

Sub-packages:

* ``functions`` - column expressions (split rule, UTF-8 repair, time buckets,
  report text, cell encodings).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``sources``   - table, line-file, socket and topic readers.
* ``streaming`` - streaming pipelines and their sinks.
* ``plans``     - named jobs that read the stored tables and run operators.
"""

__version__ = "0.1.0"
