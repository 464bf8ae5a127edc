"""Dormitory queries over a folder containing the unvalidated ``rooms`` and ``students`` tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tallyworks.plans.dormitory.store import DormitoryStore
from tallyworks.sources.exports import read_keyed_json, read_xml
from tallyworks.sources.folders import create_scratch_folder

AS_OF = date(2025, 3, 15)
