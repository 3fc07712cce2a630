"""Declared schemas and readers for the raw inputs of the ratings service.

Every input is read with its declared schema, never inferred, so a delivery
with a changed layout fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATED_MOVIES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("userID", T.LongType()),
    T.StructField("movieID", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("date_day", T.IntegerType()),
    T.StructField("date_month", T.IntegerType()),
    T.StructField("date_year", T.IntegerType()),
    T.StructField("date_hour", T.IntegerType()),
    T.StructField("date_minute", T.IntegerType()),
    T.StructField("date_second", T.IntegerType()),
])

MOVIE_GENRES = T.StructType([
    T.StructField("movieID", T.LongType()),
    T.StructField("genre", T.StringType()),
])

RATING_FEED = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("queue", T.StringType()),
    T.StructField("producer", T.StringType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
])

RATING_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LIKE_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("liked_movies", T.ArrayType(T.LongType())),
    T.StructField("movie_id", T.LongType()),
    T.StructField("users_who_liked_movie", T.ArrayType(T.LongType())),
])

FEATURE_COLUMNS = ["Pregnancies", "Glucose", "BloodPressure", "SkinThickness", "Insulin",
                   "BMI", "DiabetesPedigreeFunction", "Age"]
INTEGER_FEATURES = ["Pregnancies", "Glucose", "BloodPressure", "SkinThickness", "Insulin", "Age"]
LABEL_COLUMN = "Outcome"

PATIENT_RECORDS = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(c, T.DoubleType() if c in ("BMI", "DiabetesPedigreeFunction")
                     else T.IntegerType()) for c in FEATURE_COLUMNS]
    + [T.StructField(LABEL_COLUMN, T.IntegerType())])

PATIENT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("record", T.StringType()),
])

SCHEMAS = {
    "rated_movies": RATED_MOVIES,
    "movie_genres": MOVIE_GENRES,
    "rating_feed": RATING_FEED,
    "rating_posts": RATING_POSTS,
    "like_edits": LIKE_EDITS,
    "patient_records": PATIENT_RECORDS,
    "patient_requests": PATIENT_REQUESTS,
}


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``table_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))


def read_stream_table(spark: SparkSession, table_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table of ``table_dir`` as a file stream.

    A table stored as a folder is streamed from that folder, part files added
    later included. For a single file the stream watches ``table_dir`` and picks
    up only the file named like the table.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(table_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(table_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(table_dir)


def _numbered_text_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows of a text-file read numbered 1, 2, ... in file order.

    Within a file split rows arrive in order, so (file, split start, id
    within the split) is the file order; the numbering itself is exact and
    distributed.
    """
    from pyspark.sql import functions as F

    from reelspark.operators.sequencing import consecutive_positions

    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_mid"))
    return consecutive_positions(tagged, ["_file", "_block", "_mid"], name, start=1).drop("_file", "_block", "_mid")


def read_ratings_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated ratings file with a header, as the ``rated_movies`` table.

    Columns are read with the declared types; ``line_no`` numbers the lines
    in file order.
    """
    schema = T.StructType([f for f in RATED_MOVIES.fields if f.name != "line_no"])
    raw = spark.read.schema(schema).option("sep", "\t").option("header", True).csv(path)
    return _numbered_text_rows(raw, "line_no").select(*RATED_MOVIES.fieldNames())


def read_genres_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated genre file with a header, as the ``movie_genres`` table."""
    return spark.read.schema(MOVIE_GENRES).option("sep", "\t").option("header", True).csv(path)


def read_json_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """JSON-lines records as the table ``name``: declared types, absent keys NULL, extra keys ignored."""
    return spark.read.schema(SCHEMAS[name]).json(path)
