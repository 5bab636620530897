"""kegline: a layered brewery-directory data job on Spark.

Records fetched from a paged directory API land as timestamped JSON
snapshots (bronze), are curated into Parquet partitioned by location
(silver) and summarised into grouped counts (gold).  Around that core the
package offers directory history, data-quality reports, approximate
sketches, matching of duplicate listings and streaming variants of the
layer jobs.  Every function takes DataFrames or paths as arguments and
uses the session it is given.
"""

__version__ = "0.1.0"
