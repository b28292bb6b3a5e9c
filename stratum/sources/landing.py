"""Reading landing CSV files and declaring external tables over them.

The landing files are read by position into the declared all-string schema:

* ``header=True`` drops the first line of every file, whatever it says, so
  field binding never depends on header names;
* ``basePath`` is the entity's folder, so ``year`` and ``month`` are taken
  from the ``key=value`` folder names below it (and stay strings because the
  schema declares them so);
* the glob list selects partition folders before any file is opened;
* ``escape='"'`` reads doubled quotes inside quoted fields (JSON, comments);
* ``mode=FAILFAST`` turns a line with too few or too many fields into a job
  failure instead of a padded or cut row;
* leading and trailing spaces are kept.

An empty field reads as null, and so does a quoted empty field; the text
``NULL`` is kept as text.
"""

from __future__ import annotations

import re
from urllib.parse import unquote, urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.spec import TableSpec

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
    "enforceSchema": "true",
    "encoding": "UTF-8",
}
_LINE_END = re.compile(rb"[\r\n]")
#: Bytes read at a time in search of a file's first line.
_CHUNK = 4096


def entity_root(spec: TableSpec, lake: str) -> str:
    return f"{lake.rstrip('/')}/{spec.directory}"


def source_paths(spec: TableSpec, lake: str, globs: tuple[str, ...] | None = None) -> list[str]:
    root = entity_root(spec, lake)
    return [f"{root}/{g.strip('/')}" for g in (globs or spec.globs)]


def read_source(
    spark: SparkSession, spec: TableSpec, lake: str, globs: tuple[str, ...] | None = None
) -> DataFrame:
    """All rows of the selected landing folders: data columns, then year and month.

    One scan over all globs; a folder matched by two globs is read once.
    A glob that matches nothing fails the read, before anything is written.
    """
    reader = spark.read.schema(spec.schema()).options(**CSV_READ_OPTIONS)
    reader = reader.option("basePath", entity_root(spec, lake))
    return reader.csv(source_paths(spec, lake, globs))


def register_external(
    spark: SparkSession,
    spec: TableSpec,
    lake: str,
    globs: tuple[str, ...] | None = None,
    name: str | None = None,
    database: str | None = None,
    persistent: bool = False,
) -> DataFrame:
    """Bind ``ext_<entity>`` (or ``name``) to the selected landing folders.

    Nothing is copied.  Re-declaring the name replaces the earlier definition,
    and the folder listing is taken afresh, so a month folder added since the
    last declaration is seen.

    ``persistent=False`` registers a session view.  ``persistent=True`` creates
    a catalog table ``USING csv`` over the entity folder with only the matched
    partitions added, so it outlives the session and still reads only the
    selected years; dropping it leaves the files alone.
    """
    name = name or spec.external_table
    source = read_source(spark, spec, lake, globs)
    if not persistent:
        source.createOrReplaceTempView(name)
        return spark.table(name)
    qualified = f"{database}.{name}" if database else name
    cols = ", ".join(f"`{c}` STRING" for c in spec.all_columns)
    opts = ", ".join(f"'{k}' '{_sql_text(v)}'" for k, v in CSV_READ_OPTIONS.items())
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(
        f"CREATE TABLE {qualified} ({cols}) USING csv OPTIONS ({opts}) "
        f"PARTITIONED BY ({', '.join(spec.partition_columns)}) "
        f"LOCATION '{_sql_text(entity_root(spec, lake))}'"
    )
    # Add exactly the partitions the globs matched, taken from the file
    # listing the reader already made; no file is opened for this.
    specs = [
        "PARTITION (" + ", ".join(f"{c}='{_sql_text(v)}'" for c, v in zip(spec.partition_columns, values)) + ")"
        for values in matched_partitions(source, spec)
    ]
    if specs:
        spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS " + " ".join(specs))
    return spark.table(qualified)


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def matched_partitions(source: DataFrame, spec: TableSpec) -> list[tuple[str, ...]]:
    """Distinct partition values of the files a landing read would scan."""
    pattern = re.compile("/".join(f"{c}=([^/]*)" for c in spec.partition_columns) + "/[^/]*$")
    found = set()
    for path in source.inputFiles():
        m = pattern.search(path)
        if m:
            found.add(tuple(unquote(v) for v in m.groups()))
    return sorted(found)


def folder_glob(spec: TableSpec, values: tuple[str, ...]) -> str:
    """The landing folder of these partition values, below the entity's folder."""
    return "/".join(f"{c}={v}" for c, v in zip(spec.partition_columns, values))


def landing_folders(spark: SparkSession, spec: TableSpec, lake: str,
                    globs: tuple[str, ...] | None = None) -> list[tuple[str, ...]]:
    """Partition values of the landing folders that the globs match; folders are listed, their files are not."""
    pattern = re.compile("/".join(f"{c}=([^/]*)" for c in spec.partition_columns) + "/?$")
    found = set()
    for path in source_paths(spec, lake, globs):
        glob = spark._jvm.org.apache.hadoop.fs.Path(path)
        for status in glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob) or ():
            if m := pattern.search(status.getPath().toString()):
                found.add(tuple(unquote(v) for v in m.groups()))
    return sorted(found)


def first_line(uri: str) -> str | None:
    """The first line of a file, none if it is empty; little more than that line is read."""
    place = urlsplit(uri)
    scheme = {"s3a": "s3", "s3n": "s3"}.get(place.scheme, place.scheme)
    storage, root = FileSystem.from_uri(f"{scheme}://{place.netloc}/")
    line = b""
    with storage.open_input_stream(f"{root.rstrip('/')}/{unquote(place.path).lstrip('/')}") as stream:
        while not _LINE_END.search(line) and (more := stream.read(_CHUNK)):
            line += more
    return _LINE_END.split(line, 1)[0].decode("utf-8", "replace") if line else None


def file_headers(spark: SparkSession, spec: TableSpec, lake: str,
                 globs: tuple[str, ...] | None = None) -> DataFrame:
    """The first line of every landing file of the selected folders; empty files have none.

    Spark lists the files without reading them.  Its text reader can't stop after a line,
    so the tasks open the files themselves, through pyarrow's file systems.
    """
    files = spark.read.format("binaryFile").option("basePath", entity_root(spec, lake)).load(
        source_paths(spec, lake, globs or ("year=*/month=*",)))
    # Not deterministic, or the filter would open every file once more.
    header = F.udf(first_line, "string", useArrow=False).asNondeterministic()
    found = files.select(F.col("_metadata.file_path").alias("file_path"), "year", "month")
    return found.withColumn("header", header("file_path")).where("header IS NOT NULL")


def header_check(spark: SparkSession, spec: TableSpec, lake: str,
                 globs: tuple[str, ...] | None = None) -> DataFrame:
    """One row per landing file: its header, the declared header and where they first differ.

    ``first_mismatch`` is the 1-based position of the first header field that
    differs from the declared column (null when the header matches), so a
    reordered, renamed or missing column is flagged before a load binds
    fields by position.
    """
    expected = F.array(*[F.lit(c) for c in spec.columns])
    found = F.transform(F.split(F.col("header"), ","), lambda x: F.trim(F.regexp_replace(x, '^"|"$', "")))
    n = max(len(spec.columns), 1)
    positions = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(n)))
    first = F.array_min(F.filter(
        positions, lambda i: ~F.get(found, i - 1).eqNullSafe(F.get(expected, i - 1))))
    return file_headers(spark, spec, lake, globs).select(
        F.lit(spec.entity).alias("table_name"), "file_path", "year", "month", "header",
        F.lit(",".join(spec.columns)).alias("expected_header"),
        first.isNull().alias("matches"), first.cast("int").alias("first_mismatch"),
    )
