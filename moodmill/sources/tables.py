"""Table readers.  A data set is a folder holding one Parquet table per name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of delivered posts; nothing is inferred from the files.
POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def landing_path(root: str, name: str) -> str:
    """A table's path for a file stream.  Written as a pattern, since Spark
    takes a plain path for a folder, while a table can also be one file."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the data set folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is stored there.  Any
    other failure to read is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_posts(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    streaming: bool = False,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read delivered posts with the declared schema, as a table or a stream.

    ``path`` is a file or folder for tables and a folder for streams; ``glob``
    restricts which files of the folder are read (for example one table's
    file among several)."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(POSTS_SCHEMA).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
