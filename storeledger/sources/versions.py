"""Several tables published together, as one version of the store.

All tables of a version are written to a folder of their own first. The version
exists once a row that names this folder is added to the manifest, which happens
in one step. A run that stops midway leaves the version before it as the current
one, and readers never see tables of two versions side by side. Older versions
stay readable. One writer may publish to a store at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources.tables import write_table

_MANIFEST = "version long, folder string"


def _manifest_path(store: str) -> str:
    return f"{store.rstrip('/')}/manifest"


def versions(spark: SparkSession, store: str) -> DataFrame:
    """The versions published so far, as ``version, folder``."""
    try:
        return spark.read.schema(_MANIFEST).parquet(_manifest_path(store))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _MANIFEST)


def current_folder(spark: SparkSession, store: str) -> str | None:
    """The folder with the tables of the latest version; every job can read it. None before the first one."""
    return versions(spark, store).agg(F.max_by("folder", "version")).first()[0]


def publish(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as the next version and return its folder."""
    version = (versions(spark, store).agg(F.max("version")).first()[0] or 0) + 1
    folder = f"{store.rstrip('/')}/version-{version}-{uuid.uuid4().hex}"
    for name, df in tables.items():
        write_table(df, folder, name)
    named = spark.createDataFrame([(version, folder)], _MANIFEST).coalesce(1)
    named.write.mode("append").parquet(_manifest_path(store))
    return folder
