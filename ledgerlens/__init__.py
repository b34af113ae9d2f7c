"""ledgerlens: Spark jobs that clean, flag, warehouse and report on bank transactions.

The library is a set of DataFrame -> DataFrame operators (``ledgerlens.operators``),
column expressions (``ledgerlens.functions``), readers and writers for the landed
raw zone, the clean and flagged zones and the warehouse catalog
(``ledgerlens.sources``), batch jobs that chain them over a folder of tables
(``ledgerlens.plans``) and Structured Streaming jobs (``ledgerlens.streaming``).
"""

__version__ = "0.1.0"
