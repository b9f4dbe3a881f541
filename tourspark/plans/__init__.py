"""Jobs: each reads the tables of a source folder and returns the result DataFrame.

Every job here has the signature ``job(spark, source)`` where ``source`` is the
folder holding one Parquet dataset per table.  Jobs that also persist tables
write them under a fresh run folder inside ``spark.checkpoint.dir``.
"""

from datetime import date, datetime

# Business date and clock used when a caller gives none.
AS_OF = date(2026, 5, 1)
NOW = datetime(2026, 5, 1, 0, 0, 0)
