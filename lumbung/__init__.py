"""lumbung: label messy text values once per distinct value on Spark and deliver the result.

The library is a set of functions from DataFrames to DataFrames:

* ``lumbung.sources``   read tables, SQL queries and (id, value) records;
* ``lumbung.functions`` column expressions: whitespace keys, label text, JSON-safe values;
* ``lumbung.operators`` distinct values, batches, dictionaries, reply validation, joins, receipts;
* ``lumbung.labeling``  model requests, the pluggable labeller and the retry policies;
* ``lumbung.sinks``     JSON Lines, CSV, HTTP and dead-letter outputs;
* ``lumbung.plans``     end-to-end jobs (row enrichment, column reports, record ETL, exports);
* ``lumbung.streaming`` the same jobs over Structured Streaming sources.
"""

__version__ = "0.1.0"
