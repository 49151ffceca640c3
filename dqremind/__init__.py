"""Data-quality issue reminders as Spark DataFrame jobs.

The package turns an issue tracker's tables (issues, their history, project
membership, access groups, reminder settings and the send log) into the
reminders a scheduled run must send, the people it cannot reach and the new
"last sent" stamps. Every project and every rule is evaluated at once with
DataFrame operations; nothing loops over projects or collects data to the
driver.

Sub-packages:

* ``sources``   -- declared schemas, table readers, cleaning loaders, sinks
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- one function per step, DataFrames in and out
* ``plans``     -- end-to-end runs (owner path, group path, both, replay)
* ``streaming`` -- incremental versions fed by Structured Streaming
"""

__version__ = "0.1.0"
