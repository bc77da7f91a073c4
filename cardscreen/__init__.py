"""Card-transaction history and fraud screening on Spark.

Daily full snapshots (passport blacklist, terminals) are merged into type-2
history tables, daily transaction files are appended to a versioned ledger,
and every newly loaded batch is screened once by five fraud rules whose hits
are appended to a report. Every step is a DataFrame job.
"""

__version__ = "0.1.0"
