"""Raw JSON weather documents: land them and read them back.

Two layouts are supported.  ``land_documents`` keeps one document per
location, so landing again replaces only those of the locations landed.
``write_named_documents`` writes each document to a file whose name is chosen
by the data (as the weather service's files are named ``wx_<city>.json``).
Either way each task writes its own documents through ``pyarrow.fs``, and a
retried task rewrites the same paths: a DataFrame writer can neither name
files nor make hundreds of thousands of small ones in reasonable time.

``write_named_documents`` lists what it wrote in a manifest.  Documents are
best read by it: tasks open the listed files directly, while a scan of the
root folder first has the driver list a folder for every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainpanel.functions import city_from_file_name
from rainpanel.schemas import DAILY_ARRAYS
from rainpanel.session import make_folder, qualified

# Fields a weather document is read with; other fields are kept in the file
# but not parsed.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("daily", DAILY_ARRAYS),
])

MANIFEST_SCHEMA = "folder string, name string, path string, n_bytes long"

# File that holds the landed document of a key, inside the folder of that key.
LANDED_NAME = "document.json"

# Documents that a reading task holds before it hands them on.
HELD_DOCUMENTS = 500


# Microsecond timestamps with their offset, so a landed instant reads back unchanged.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def document_json(columns: list[str], pretty: bool = True):
    """The document text of a row: the given columns as a (pretty) JSON object."""
    options = {"pretty": "true" if pretty else "false", "ignoreNullFields": "false",
               "timestampFormat": TIMESTAMP_FORMAT}
    return F.to_json(F.struct(*[F.col(c) for c in columns]), options)


def land_documents(docs: DataFrame, root: str, key: str = "location_id",
                   body_columns: list[str] | None = None) -> None:
    """Write one JSON document per ``key`` value under ``root/<key>=<value>/``,
    replacing the previous document of every key written, leaving the others."""
    body_columns = body_columns or [c for c in docs.columns if c != key]
    text = docs.select(partition_value(key).alias(key), F.lit(LANDED_NAME).alias("_name"),
                       document_json(body_columns).alias("_body"))
    make_folder(docs.sparkSession, root)
    uri = qualified(docs.sparkSession, root)
    written = _spread(text).mapInPandas(_writer(uri, key, "_name", "_body"), MANIFEST_SCHEMA)
    written.write.format("noop").mode("overwrite").save()


def partition_value(column: str):
    """``column`` as Spark writes it into the name of a partition folder."""
    text = F.col(column).cast("string")
    for c in "%\"#'*/:=?\\{[]^":
        text = F.replace(text, F.lit(c), F.lit(f"%{ord(c):02X}"))
    return F.when(text != "", text).otherwise("__HIVE_DEFAULT_PARTITION__")


def _spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt evenly over all tasks: each row costs a file, however few bytes it has."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified path, for use in tasks, and the path inside it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _writer(uri: str, folder_col: str, name_col: str, body_col: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = file_system(uri)
        for pdf in batches:
            out = []
            for folder, name, body in zip(pdf[folder_col], pdf[name_col], pdf[body_col]):
                directory = f"{base}/{folder_col}={folder}"
                filesystem.create_dir(directory, recursive=True)
                path = f"{directory}/{name}"
                data = body.encode("utf-8")
                with filesystem.open_output_stream(path) as f:
                    f.write(data)
                out.append((str(folder), name, path, len(data)))
            yield pd.DataFrame(out, columns=["folder", "name", "path", "n_bytes"])
    return write


def write_named_documents(docs: DataFrame, root: str, folder_col: str, name_col: str,
                          body_columns: list[str]) -> DataFrame:
    """Write each row as a pretty-printed JSON file ``root/<folder_col>=<v>/<name>``.

    The manifest of written files (folder, name, path, bytes) is itself
    written to ``root/_manifest`` (a hidden folder that document scans skip),
    so the documents are written exactly once; the re-read manifest is
    returned for a later read to check itself against.
    """
    text = docs.select(
        F.col(folder_col).cast("string").alias(folder_col), F.col(name_col).alias(name_col),
        document_json(body_columns).alias("_body"),
    )
    manifest = text.mapInPandas(_writer(qualified(docs.sparkSession, root), folder_col, name_col, "_body"), MANIFEST_SCHEMA)
    manifest.write.mode("overwrite").parquet(f"{root}/_manifest")
    return docs.sparkSession.read.parquet(f"{root}/_manifest")


def read_documents(spark: SparkSession, root: str, schema: T.StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Read every multi-line JSON document under ``root`` with a fixed schema.

    A truncated or non-JSON file fails the read (FAILFAST) instead of turning
    into a row of nulls.  Partition folders (``key=value``) come back as
    columns; ``_file_name`` is the decoded file name.
    """
    docs = (spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST")
            .option("timestampFormat", TIMESTAMP_FORMAT).option("basePath", root).json(root))
    encoded = F.col("_metadata.file_name")
    # Hadoop paths percent-encode names; a literal '+' must survive decoding.
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return docs.withColumn("_file_name", decoded)


def check_complete(manifest: DataFrame, root: str) -> None:
    """Raise when a document listed in ``manifest`` is absent; tasks look the files up."""
    uri = qualified(manifest.sparkSession, root)

    def absent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, _ = file_system(uri)
        for pdf in batches:
            found = filesystem.get_file_info(pdf["path"].tolist())
            yield pdf[[info.type != fs.FileType.File for info in found]]

    lost = _spread(manifest.select("path")).mapInPandas(absent, "path string")
    n, first = lost.agg(F.count("path"), F.min("path")).first()
    if n:
        raise FileNotFoundError(f"{n} listed documents are missing, the first is {first}")


def read_listed_documents(manifest: DataFrame, root: str, schema: T.StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Read every document listed in ``manifest`` with a fixed schema: ``_folder``, ``_file_name``
    and the fields of ``schema``.

    A missing, truncated, empty or non-JSON file fails the read.
    """
    uri = qualified(manifest.sparkSession, root)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, _ = file_system(uri)
        for pdf in (batch[i:i + HELD_DOCUMENTS] for batch in batches for i in range(0, len(batch), HELD_DOCUMENTS)):
            bodies = []
            for path in pdf["path"]:
                with filesystem.open_input_stream(path) as f:
                    bodies.append(f.read().decode("utf-8"))
            yield pd.DataFrame({"_folder": pdf["folder"], "_file_name": pdf["name"], "_body": bodies})

    texts = _spread(manifest.select("folder", "name", "path")).mapInPandas(
        read, "_folder string, _file_name string, _body string")
    parsed = F.from_json("_body", schema, {"mode": "FAILFAST", "timestampFormat": TIMESTAMP_FORMAT})
    empty = F.raise_error(F.concat(F.lit("no document in "), "_folder", F.lit("/"), "_file_name"))
    return texts.select("_folder", "_file_name", F.coalesce(parsed, empty).alias("_doc")).select(
        "_folder", "_file_name", "_doc.*")


def weather_document_summary(spark: SparkSession, root: str, folder_col: str = "response_id",
                             manifest: DataFrame | None = None) -> DataFrame:
    """Read the weather documents filed under ``root/<folder_col>=<id>/wx_<city>.json``.

    One row per document: the folder id; ``city`` = the file name without the
    leading ``wx_`` and trailing ``.json``, otherwise as written (case, blanks
    and accents kept); coordinates; and the length of each daily array (null
    where the array is null).  With a ``manifest`` the documents that it lists
    are read, and a missing one fails the read, as a malformed one always does.
    """
    if manifest is None:
        schema = T.StructType(DOCUMENT_SCHEMA.fields + [T.StructField(folder_col, T.LongType())])
        docs = read_documents(spark, root, schema)
    else:
        check_complete(manifest, root)
        docs = read_listed_documents(manifest, root).withColumn(folder_col, F.col("_folder").cast("long"))
    city = city_from_file_name("_file_name")

    def length(name: str):
        arr = F.col("daily")[name]
        return F.when(arr.isNotNull(), F.size(arr))

    return docs.select(
        folder_col, city.alias("city"), "latitude", "longitude",
        length("time").alias("n_time"), length("precipitation_sum").alias("n_precip"),
        length("temperature_2m_max").alias("n_tmax"), length("temperature_2m_min").alias("n_tmin"),
    )
