"""Entry points for open orders and quotes."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from depotkit.defaults import AS_OF, AS_OF_DATE, LOCATION_THRESHOLD
from depotkit.sources import open_snapshot, open_store
