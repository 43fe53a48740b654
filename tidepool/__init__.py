"""tidepool: ingest, clean and serve JSON pin records with Spark.

Records arrive as JSON messages on a topic (or as request bodies at intake),
are validated against an eleven-field contract, landed in a JSON lake,
cleaned by one shared set of rules on both the batch and the streaming path,
and loaded into a keyed serving table. Table-activity scrapes of the serving
databases become monitoring metrics.
"""

__version__ = "0.1.0"
