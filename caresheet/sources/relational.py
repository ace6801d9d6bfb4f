"""Landing the operational database into typed columnar tables.

The clinic's source of truth is a relational database. Reports never query it
directly: a snapshot job reads each table in parallel slices and lands it as
Parquet with the declared schema, and every report reads the landed copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.sources.tables import SCHEMAS, schema_mismatches, table_path


class SchemaMismatch(ValueError):
    """A source column's type differs from the declared one."""


#: Column by which each table is read in slices: object ids where rows have one, else the patient or plan number.
SLICE_COLUMNS = {
    "patient_registration": "patient_id",
    "patient_rpp_registration": "_id",
    "patient_appointment": "_id",
    "patient_rpp_assignment": "patient_rpp_id",
    "patient_prescription": "patient_id",
    "patient_provision_diagnosis_treatment": "patient_id",
    "patient_csr_terms": "patientid",
    "patient_feedback": "patient_id",
    "patient_session": "patient_id",
}


def key_slices(column: str, bounds: list[int | str]) -> list[str]:
    """Conditions that split a table into the ranges of a key between ``bounds``.

    Every row meets exactly one condition, whatever its key: the outer ranges are
    open, and the first has the NULLs.
    """
    texts = ["'" + bound.replace("'", "''") + "'" if isinstance(bound, str) else str(bound) for bound in sorted(set(bounds))]
    if not texts:
        return ["1 = 1"]
    return [f"{column} < {texts[0]} OR {column} IS NULL",
            *(f"{column} >= {start} AND {column} < {end}" for start, end in zip(texts, texts[1:])),
            f"{column} >= {texts[-1]}"]


def read_database_table(spark: SparkSession, url: str, table: str, slices: int = 64, properties: dict | None = None,
                        schema_name: str = "public") -> DataFrame:
    """Read one clinic table of the PostgreSQL database at a JDBC ``url`` in up to ``slices`` parallel key ranges.

    The ranges hold equally many rows: their bounds are quantiles of the key, found by
    one query inside the database. (Even steps from the least to the greatest key would
    not do: a few stray plan numbers lie far from the rest, and object ids begin with
    their time.) Column types are checked against the declared schema; times are
    wall-clock times, without a zone.
    """
    props = dict(properties or {})
    qualified, key = f"{schema_name}.{table}" if schema_name else table, SLICE_COLUMNS[table]
    shares = ", ".join(str(step / slices) for step in range(1, slices))
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT unnest(percentile_disc(ARRAY[{shares}]::float8[]) WITHIN GROUP (ORDER BY {key})) "
                               f"AS bound FROM {qualified}").load().collect())
    conditions = key_slices(key, [row["bound"] for row in bounds if row["bound"] is not None])
    rows = spark.read.option("preferTimestampNTZ", "true").jdbc(url, qualified, predicates=conditions, properties=props)
    return conform(rows, table)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and select its columns in order."""
    declared = SCHEMAS[table]
    problems = schema_mismatches(df.schema, declared)
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_landed_copy(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a table exported as Parquet with its stored types, checked against the declared schema.

    Parquet files are split into parallel slices by row group.
    """
    return conform(spark.read.parquet(table_path(source_dir, table)), table)
