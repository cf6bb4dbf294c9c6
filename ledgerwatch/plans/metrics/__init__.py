"""Queries for current and historical wallet metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgerwatch.operators import merge
from ledgerwatch.plans import DEFAULT_AS_OF
from ledgerwatch.sources.dataset import read_table
from ledgerwatch.storage.warehouse import Warehouse
