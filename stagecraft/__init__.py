"""stagecraft: ingest, clean, flatten, profile and load data into a star schema on Spark.

The library is a set of ``Column -> Column`` functions (``stagecraft.functions``),
``DataFrame -> DataFrame`` operators (``stagecraft.operators``), readers and writers
(``stagecraft.sources``), batch jobs built from them (``stagecraft.plans``) and their
Structured Streaming counterparts (``stagecraft.streaming``).
"""

__version__ = "0.1.0"
