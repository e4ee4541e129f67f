"""reachlens: reach-and-growth reporting as Spark DataFrame jobs.

Landed API responses, profile HTML pages and spreadsheet exports are turned into typed
tables, yearly reports, leaderboards and cumulative growth series for every tracked
entity in one job.  Sub-packages:

* ``sources``   - declared table schemas, the landing-table decoder and report sinks
* ``functions`` - column expressions (white space, integer text, JSON and HTML helpers)
* ``operators`` - DataFrame -> DataFrame building blocks per domain
* ``plans``     - jobs of ``(spark, base_dir)`` that read the tables and compose operators
* ``streaming`` - the landing table read as a stream: decoding and report refresh
"""

__version__ = "0.1.0"
