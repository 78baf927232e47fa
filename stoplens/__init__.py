"""Traffic-stop analytics on Spark.

Clean raw stop logs into a typed ledger, compute headline metrics in batch or
from a live feed, answer the dashboard's reports and further breakdowns, and
predict outcomes for tables of requests from matching past stops. Everything
is a composable DataFrame transformation that Spark plans and runs at scale.
"""

__version__ = "0.1.0"
