"""The staged landing load: declare, replace, append.

``run_load`` is the generic form of every landing load: it declares the
external table ``ext_<entity>`` over the entity's selected year folders,
replaces ``raw_<entity>`` from it and then appends the external table's rows
to it once more.  A source row present k times in the files is therefore
stored 2k times; a full rerun gives 2k again because the replace starts over.
``append=False`` stops after the replace and keeps a single copy.

Recovering from a load that stopped part-way means rerunning the whole load,
never the append alone (that would leave three copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.operators.sinks import append_table, replace_table
from stratum.sources.landing import (CSV_READ_OPTIONS, entity_root, folder_glob, landing_folders, register_external,
                                     source_paths)
from stratum.spec import LOADS, TableSpec

DEFAULT_DATABASE = "raw"


def run_load(
    spark: SparkSession,
    spec: TableSpec,
    lake: str,
    database: str = DEFAULT_DATABASE,
    append: bool = True,
    globs: tuple[str, ...] | None = None,
    counted: Observation | None = None,
) -> DataFrame:
    """Load one landing entity into ``<database>.raw_<entity>`` and return that table.

    ``counted`` observes ``source_rows``, the number of landing rows, while the replace reads them.
    """
    external = register_external(spark, spec, lake, globs)
    raw = f"{database}.{spec.raw_table}"
    replace_table(external.observe(counted, F.count(F.lit(1)).alias("source_rows")) if counted else external, raw)
    if append:
        append_table(spark.table(spec.external_table), raw)
    return spark.table(raw)


def run_named_load(spark: SparkSession, load: str, lake: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Run one of the seven ready-made loads by name (for example ``invoice_load``)."""
    return run_load(spark, LOADS[load], lake, database)


def sound_rows(spark: SparkSession, spec: TableSpec, lake: str) -> int:
    """How many rows of the selected landing folders have the declared number of fields."""
    folders = landing_folders(spark, spec, lake)
    if not folders:
        return 0
    rows = spark.read.schema(spec.schema()).options(**CSV_READ_OPTIONS | {"mode": "DROPMALFORMED", "columnPruning": "false"})
    return rows.option("basePath", entity_root(spec, lake)).csv(
        source_paths(spec, lake, tuple(folder_glob(spec, f) for f in folders))).count()


def run_all_loads(
    spark: SparkSession, lake: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Run the seven ready-made loads and report what each raw table holds.

    Each load is independent: one failing does not stop the others.  Its ``status`` is
    then ``failed`` instead of ``completed`` and ``error`` gives the reason.
    ``source_rows`` counts the well-formed rows of the selected landing folders (only a
    failed load scans them once more for that),
    ``stored_rows`` the raw table after the run (null if there is none).
    """
    rows = []
    for spec in LOADS.values():
        counted = Observation()
        try:
            run_load(spark, spec, lake, database, counted=counted)
            error = None
        except Exception as exc:  # one load's failure is reported, the rest still run
            error = f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"
        stored = f"{database}.{spec.raw_table}"
        stored_rows = spark.table(stored).count() if spark.catalog.tableExists(stored) else None
        source_rows = sound_rows(spark, spec, lake) if error else counted.get["source_rows"]
        rows.append((spec.raw_table, "failed" if error else "completed", source_rows, stored_rows, error))
    return spark.createDataFrame(
        rows, "raw_table string, status string, source_rows bigint, stored_rows bigint, error string"
    )


def halve_copies(raw: DataFrame) -> DataFrame:
    """Undo the load's doubling: each distinct row seen c times is kept c/2 times.

    Genuine repeats of the source survive.  Rows are counted per distinct
    value (a map-side partial aggregate), then each distinct row is expanded
    back to half its count; no row is ever compared with another.
    """
    cols = raw.columns
    counted = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        counted.where(F.col("_copies") >= 2)
        .withColumn("_keep", F.explode(F.sequence(F.lit(1), (F.col("_copies") / 2).cast("int"))))
        .select(*cols)
    )
