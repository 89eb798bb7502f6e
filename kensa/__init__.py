"""kensa: data-quality checks and layered warehouse loads on Spark.

Feeds land as all-text rows; declarative checks validate them, loads type and
stage them and replace or upsert them into warehouse tables, and marts are
refreshed from the warehouse.  Everything is a DataFrame plan run by Spark.
"""

__version__ = "0.1.0"
