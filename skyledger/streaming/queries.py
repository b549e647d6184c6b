"""Queries that run the streaming jobs to completion by replaying the tables in a data directory.

Each starts from a temporary warehouse and returns its final table. To run a stream continuously, run its job class
on a ``Feed`` of your landing directory instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.drills import run_until
from skyledger.plans.queries import seeded_warehouse
from skyledger.sources import inputs
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.failures import OutageSessions, RetryRecovery
from skyledger.streaming.ingest import ResponseIngest
from skyledger.streaming.monitors import FetchHealth, QualityMonitor
