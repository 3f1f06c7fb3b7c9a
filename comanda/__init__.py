"""comanda: restaurant booking and ordering analytics on Apache Spark.

The package turns the data work of a reservations-and-orders service into
set-at-a-time Spark jobs: every API request is a row of a request DataFrame,
every check is a column, and every write produces the next version of a table.

Layout:

* ``functions`` -- column expressions (tokenizing, parsing, hashing, ranking).
* ``sources``   -- schemas, table readers, the versioned table store, JSON export.
* ``operators`` -- DataFrame-to-DataFrame operators (lookups, rules, mutations,
  availability, search, cache, sketches, graphs, generators, models).
* ``plans``     -- jobs that read a folder of tables and run one query each.
* ``streaming`` -- Structured Streaming jobs over the request log.
"""

__version__ = "0.1.0"
