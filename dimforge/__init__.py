"""dimforge: build warehouse dimension tables from raw staging tables on Spark.

The library turns the raw staging tables of a brokerage into two warehouse
dimensions - a branch dimension and a client master - and carries the data
quality reports, history keeping, streaming and loading jobs that go with them.

Every job is a DataFrame plan: staging tables are read with declared schemas,
joined on the client id, merged field by field in source priority, translated
through a code book and loaded into existing catalog tables after conforming to
their schemas.  Catalyst chooses the physical plan; a lookup table is broadcast
only after its size has been checked.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
