"""Landing to bronze: copy every landed file, byte for byte, under a dated key.

Every regular file directly in the landing folder (hidden, empty and
non-statement files included; subfolders not entered) is copied to
``<bronze root>/<dd-MM-yyyy>/<file name>`` for the run date. Copies run on
the executors and stream bytes through a SHA-256 digest; each lands under a
temporary name and is renamed into place, so rerunning a date replaces its
own keys and leaves other dates untouched. Landing files stay in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.keys import dated_object_key
from ledgerflow.sinks.files import COPY_SCHEMA, copy_batches
from ledgerflow.sources.files import storage_settings
from ledgerflow.sources.listing import list_folder


def landing_to_bronze(
    spark: SparkSession,
    landing: str,
    bronze_root: str,
    run_date: dt.date,
    manifest_path: str,
) -> DataFrame:
    """Copy the landing folder to bronze for ``run_date`` and return the manifest.

    The manifest ``(key, length, sha256)`` is written to ``manifest_path``
    (that write is what runs the copies) and read back. An empty folder gives
    an empty manifest and writes nothing; a missing folder raises.
    """
    listing = list_folder(spark, landing)
    keyed = listing.select("path", dated_object_key(F.lit(run_date), F.col("file_name")).alias("key"))
    manifest = keyed.mapInArrow(copy_batches(bronze_root, storage_settings(spark)), COPY_SCHEMA)
    manifest.write.mode("overwrite").parquet(manifest_path)
    return spark.read.parquet(manifest_path)
