"""Constants and helpers shared by the job modules."""

import logging

from pyspark.sql import DataFrame, SparkSession

from corpuslens.operators.events import event_calendar
from corpuslens.sources.store import Store
from corpuslens.sources.tables import read_events
from corpuslens.workspace import new_folder

# The default newspapers to analyze, and the pair compared as P and Q.
STUDIED_SOURCES = ("Orvane_Courier", "Keldry_Daily", "Zumbra_Flash")
SOURCE_P, SOURCE_Q = STUDIED_SOURCES[:2]

_log = logging.getLogger(__name__)


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``news_events`` table and return the calendar of days around each event."""
    return event_calendar(read_events(spark, data_dir))


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` or a new directory. Jobs write into it, never overwriting it as a whole."""
    output_dir = output or new_folder(spark, "output")
    _log.info("Writing to %s", output_dir)
    return output_dir


def open_store(spark: SparkSession, output: str | None) -> Store:
    """Open the store at ``output``, or a new store if no path is given."""
    return Store(spark, output_folder(spark, output))
