"""The lead spreadsheet and the landed lead-API responses.

The lead sheet is landed as a table with its sheet row number (``row_no``);
later rows of the same lead id are updates. Lead-API responses are landed one
row per request with the raw JSON body, and are unnested into one row per lead
record.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caresheet.functions.dates import text_day
from caresheet.functions.lead_json import parsed_leads
from caresheet.functions.text import non_blank, sheet_key, strip_unicode, ten_digit_phone, trimmed_int
from caresheet.operators.sheets import lead_cells
from caresheet.sources.published import publish_sheet
from caresheet.sources.tables import LEAD_SHEET_COLUMNS, ClinicTables, table_path

LOG = logging.getLogger(__name__)

#: The CRM's lead stages that the sync reads.
LEAD_STAGES = range(1, 25)
#: Earliest lead creation date the sync asks the CRM for.
LEADS_FROM = dt.date(2021, 1, 1)


# --------------------------------------------------------------------------- the sheet


def latest_leads(leads: DataFrame) -> DataFrame:
    """One row per stripped, non-blank lead id: the row with the greatest ``row_no``.

    A single aggregation with ``max_by`` keeps one candidate row per id in each
    map task's buffer, so an id updated a million times costs no more than one.
    """
    others = [c for c in ("row_no",) + LEAD_SHEET_COLUMNS if c != "lead_id"]
    keyed = leads.withColumn("_key", sheet_key("lead_id")).where(F.col("_key") != F.lit(""))
    return (keyed.groupBy(F.col("_key").alias("lead_id"))
            .agg(F.max_by(F.struct(*others), F.col("row_no")).alias("r"))
            .select("lead_id", *[F.col(f"r.{c}").alias(c) for c in others]))


def lead_sheet_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current row of every lead id in the lead sheet."""
    return latest_leads(ClinicTables(spark, source_dir).leads)


def lead_sheet_publish(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The lead sheet for people to read: one line per lead, in the sheet's columns; published at ``target``, if given."""
    cells = lead_cells(lead_sheet_latest(spark, source_dir).select(*LEAD_SHEET_COLUMNS))
    publish_sheet(cells, target)
    return cells


def check_sheet_header(columns: list[str]) -> None:
    """Fail unless the sheet's columns are exactly the eleven lead columns, in order."""
    sheet = [c for c in columns if c != "row_no"]
    if tuple(sheet) != LEAD_SHEET_COLUMNS:
        raise ValueError(f"lead sheet header {sheet} is not {list(LEAD_SHEET_COLUMNS)}")


def index_leads(leads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map each stripped, non-blank lead id to its last sheet row, and count all rows read.

    Returns the index and a one-row count of the sheet's records (blank ids
    included); on Parquet the count is answered from file footers.
    """
    check_sheet_header(leads.columns)
    records = leads.agg(F.count(F.lit(1)).alias("records"))
    index = (leads.withColumn("_key", sheet_key("lead_id")).where(F.col("_key") != F.lit(""))
             .groupBy(F.col("_key").alias("lead_id")).agg(F.max("row_no").alias("row_no")))
    return index, records


def lead_sheet_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last sheet row of every lead id; logs how many records the sheet has.

    Fails if the sheet's own header is not the eleven lead columns.
    """
    check_sheet_header(ensure_sheet_header(spark, table_path(source_dir, "leads"), fmt="parquet"))
    index, records = index_leads(ClinicTables(spark, source_dir).leads)
    LOG.info("lead sheet: %d records", records.first()["records"])
    return index


def read_lead_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a lead sheet published as CSV, checking its header row first.

    Every cell is read as text (ids such as ``007`` keep their zeros) and
    quoted line breaks stay inside their cell. A sheet whose header is not
    the eleven lead columns fails before any row is read. The sheet must
    carry its ``row_no`` column, since a folder of CSV parts has no row order.
    """
    reader = spark.read.options(header="true", multiLine="true", escape='"', quote='"')
    columns = reader.csv(path).columns
    check_sheet_header(columns)
    schema = StructType([StructField(c, StringType()) for c in columns])
    sheet = reader.schema(schema).csv(path)
    return sheet.withColumn("row_no", F.col("row_no").cast("long")) if "row_no" in columns else sheet


def _header_frame(spark: SparkSession, columns: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(columns)], "position int, column_name string")


def ensure_sheet_header(spark: SparkSession, target: str, fmt: str = "csv") -> list[str]:
    """Create the lead sheet with its eleven-column header if the target has none.

    An existing header (and every row under it) is left untouched. A target that
    holds data but can't be read fails and stays as it is. Returns the header in force afterwards.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    columns: list[str] = []
    if fs.exists(path) and fs.getContentSummary(path).getLength():
        reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
        columns = [c for c in reader.format(fmt).load(target).columns if c != "row_no"]
    if not columns:
        empty = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in LEAD_SHEET_COLUMNS]))
        # An existing target without a header gets a header file added next to whatever it holds; nothing in
        # it is replaced or removed.
        writer = empty.coalesce(1).write.mode("append" if fs.exists(path) else "errorifexists")
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.format(fmt).save(target)
        columns = list(LEAD_SHEET_COLUMNS)
    return columns


def lead_sheet_init(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Ensure the lead sheet target has its header; returns the header as (position, column_name)."""
    if target is None:
        columns = ensure_sheet_header(spark, table_path(source_dir, "leads"), fmt="parquet")
    else:
        columns = ensure_sheet_header(spark, target)
    return _header_frame(spark, columns)


def _stage(col: str = "lead_stage") -> Column:
    return trimmed_int(col)


def created_day(col: Column | str = "lead_created_at") -> Column:
    """Day on which a lead was created; NULL for text that is no date."""
    return text_day(col)


def leads_in_stage_range(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Sheet rows in stages 1-24 created from 2021-01-01 to the report date, unchanged."""
    t = ClinicTables(spark, source_dir)
    to_date = t.report_date(as_of)
    stage = _stage()
    day = created_day()
    return t.leads.where(stage.between(min(LEAD_STAGES), max(LEAD_STAGES))
                         & day.between(F.lit(LEADS_FROM), F.lit(to_date)))


def lead_stage_page(spark: SparkSession, source_dir: str, limit: int = 1, offset: int = 0) -> DataFrame:
    """One page (by row order) of the leads of every stage 1-24.

    The per-stage rank is bounded by ``offset + limit``, which Spark applies as
    a partial group limit on each map task before the shuffle; a stage holding
    most of the sheet is cut to one page per task first.
    """
    t = ClinicTables(spark, source_dir)
    staged = (t.leads.withColumn("stage", _stage())
              .where(F.col("stage").between(min(LEAD_STAGES), max(LEAD_STAGES))))
    w = Window.partitionBy("stage").orderBy("row_no")
    ranked = staged.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= offset + limit)
    return (ranked.where(F.col("rank") > offset)
            .select("stage", F.col("rank").cast("int"), "row_no", "lead_id"))


def lead_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads per stage, each lead id counted once by its latest row."""
    latest = latest_leads(ClinicTables(spark, source_dir).leads)
    stage = strip_unicode("lead_stage")
    return (latest.groupBy(F.when(stage != "", stage).alias("lead_stage"))
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count(F.when(non_blank("nextcallback_at"), 1)).alias("with_callback"),
                 F.count(F.when(non_blank("lead_email"), 1)).alias("with_email")))


def lead_phone_patient_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads and registered patients sharing a valid ten-digit phone."""
    t = ClinicTables(spark, source_dir)
    leads = (latest_leads(t.leads).select("lead_id", ten_digit_phone("lead_phone").alias("phone"))
             .where(F.col("phone").isNotNull()))
    patients = (t.registration.select("patient_id", ten_digit_phone("mobile_number").alias("phone"))
                .where(F.col("phone").isNotNull()))
    return leads.join(patients, "phone").select("lead_id", "patient_id", "phone")


# --------------------------------------------------------------------------- API responses


def parse_responses(responses: DataFrame) -> DataFrame:
    """200 responses with ``parsed``: their ``leads``, or NULL if the body is missing or not JSON."""
    return responses.where(F.col("status_code") == 200).withColumn("parsed", parsed_leads("body"))


def unnest_responses(responses: DataFrame, *keep: str) -> DataFrame:
    """One row per lead record of every successful, parseable response, with the columns of the response to ``keep``.

    ``fields`` maps each top-level key of the record, in document order, to its
    value: text as is, numbers and booleans as they are written, nested objects and
    arrays as compact JSON, null as NULL. A record that is not an object gives an
    empty map.
    """
    keep = keep or ("request_id", "stage_id", "page_offset")
    records = parse_responses(responses).select(*keep, F.posexplode("parsed.leads").alias("position", "fields"))
    return records.select(*keep, F.col("position").cast("int"), "fields")


def unparseable_responses(responses: DataFrame) -> DataFrame:
    """Successful (200) responses whose body is missing or does not parse as JSON."""
    return parse_responses(responses).where("parsed IS NULL").select("request_id", "stage_id", "page_offset",
                                                                      "fetched_at", "body")


def lead_response_unnest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lead-API responses as one row per lead record."""
    return unnest_responses(ClinicTables(spark, source_dir).lead_responses)


def first_lead_keys(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Keys, in document order, of the first record of the lowest stage and page that has one.

    The choice is a single ``min_by`` aggregate, so no sort of the responses
    is needed. Raises ``LookupError`` when no stage from 1 to 24 returned a lead.
    """
    records = unnest_responses(responses).where(
        (F.col("position") == 0) & F.col("stage_id").between(min(LEAD_STAGES), max(LEAD_STAGES)))
    first = F.min_by(F.map_keys("fields"), F.struct("stage_id", "page_offset", "request_id"))
    keys = records.agg(first.alias("keys")).first()["keys"]
    if keys is None:
        raise LookupError("no lead found in stages 1 to 24")
    return spark.createDataFrame(list(enumerate(keys, 1)), "position int, key_name string")


def lead_key_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Field names of the first lead found when scanning stages 1 to 24 in order."""
    return first_lead_keys(spark, ClinicTables(spark, source_dir).lead_responses)


def record_keys(responses: DataFrame) -> DataFrame:
    """Keys of every lead record: ``stage_id``, ``place`` (from 0), ``key_name`` and whether its value ``is_null``.

    These need no exact values, so Spark's own JSON functions find them. Those stop
    reading after the first value of a body: a mark set behind it is reached only if
    nothing else stands there.
    """
    mark = F.xxhash64("body").cast("string")
    marked = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(', "'), mark, F.lit('"]')))
    whole = responses.where((F.col("status_code") == 200) & (F.try_variant_get(marked, "$[1]", "string") == mark))
    text, value = (F.from_json("body", f"struct<lead_data: array<{kind}>>").getField("lead_data") for kind in ("string", "variant"))
    records = (whole.select("stage_id", F.explode(F.arrays_zip(text.alias("text"), value.alias("value"))).alias("record"))
               .select("stage_id", "record.*").where(F.schema_of_variant("value").startswith("OBJECT<")))
    keys = records.select("stage_id", F.from_json("text", "map<string,string>").alias("fields"),
                          F.posexplode(F.array_distinct(F.json_object_keys("text"))).alias("place", "key_name"))
    return keys.select("stage_id", "place", "key_name", F.element_at("fields", F.col("key_name")).isNull().alias("is_null"))


def key_inventory(responses: DataFrame) -> DataFrame:
    """Per top-level key: records having it, records where it is null, first position, stages.

    The only shuffle is the final per-key aggregation, combined on the map side.
    """
    return (record_keys(responses).groupBy("key_name")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if("is_null").alias("null_records"),
                 (F.min("place") + 1).alias("first_position"), F.countDistinct("stage_id").alias("stages")))


def lead_key_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every top-level key across all landed lead records, with how often and where it appears."""
    # Of a repeated key the last value counts, as in common JSON readers.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return key_inventory(ClinicTables(spark, source_dir).lead_responses)


# --------------------------------------------------------------------------- reference SQL

_KEY_SQL = "regexp_replace(coalesce(lead_id, ''), '^\\s+|\\s+$', '', 'g')"
_STAGE_SQL = ("CASE WHEN regexp_full_match(regexp_replace(lead_stage, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]{1,9}') "
              "THEN CAST(regexp_replace(lead_stage, '^\\s+|\\s+$', '', 'g') AS INTEGER) END")
LEAD_SHEET_LATEST_SQL = f"""
SELECT k AS lead_id, row_no, lead_name, lead_phone, lead_email, lead_source, lead_stage, treatment,
       lead_created_at, nextcallback_at, comments, last_updated
FROM (SELECT *, {_KEY_SQL} AS k, row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY row_no DESC) AS rn FROM leads)
WHERE rn = 1 AND k <> ''"""

_PHONE_SQL = """
(CASE WHEN regexp_full_match(
   CASE WHEN length(d) = 12 AND d LIKE '91%' THEN substr(d, 3) WHEN length(d) = 11 AND d LIKE '0%' THEN substr(d, 2) ELSE d END,
   '[6-9][0-9]{9}')
 THEN CASE WHEN length(d) = 12 AND d LIKE '91%' THEN substr(d, 3) WHEN length(d) = 11 AND d LIKE '0%' THEN substr(d, 2) ELSE d END END)"""

_SQL = {
    "lead_sheet_latest": LEAD_SHEET_LATEST_SQL,
    "lead_sheet_index": f"""
SELECT {_KEY_SQL} AS lead_id, max(row_no) AS row_no FROM leads WHERE {_KEY_SQL} <> '' GROUP BY 1""",
    "leads_in_stage_range": f"""
WITH b AS (SELECT CAST(max(date_created) AS DATE) AS as_of FROM patient_appointment),
l AS (
  SELECT leads.*, {_STAGE_SQL} AS st,
         CASE WHEN regexp_full_match(lead_created_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?)?')
                THEN TRY_CAST(strptime(substr(lead_created_at, 1, 10), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(lead_created_at, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                THEN TRY_CAST(try_strptime(lead_created_at, '%d-%m-%Y') AS DATE) END AS created
  FROM leads
)
SELECT l.* EXCLUDE (st, created) FROM l, b
WHERE st BETWEEN 1 AND 24 AND created BETWEEN DATE '2021-01-01' AND b.as_of""",
    "lead_stage_page": f"""
SELECT stage, CAST(rank AS INTEGER) AS rank, row_no, lead_id FROM (
  SELECT {_STAGE_SQL} AS stage, row_number() OVER (PARTITION BY {_STAGE_SQL} ORDER BY row_no) AS rank, row_no, lead_id
  FROM leads
) WHERE stage BETWEEN 1 AND 24 AND rank = 1""",
    "lead_stage_counts": f"""
SELECT CASE WHEN s <> '' THEN s END AS lead_stage, count(*) AS leads,
       count(*) FILTER (WHERE nextcallback_at IS NOT NULL AND nextcallback_at <> '') AS with_callback,
       count(*) FILTER (WHERE lead_email IS NOT NULL AND lead_email <> '') AS with_email
FROM (SELECT *, regexp_replace(lead_stage, '^\\s+|\\s+$', '', 'g') AS s FROM ({LEAD_SHEET_LATEST_SQL}))
GROUP BY 1""",
    "lead_phone_patient_match": f"""
WITH l AS (SELECT lead_id, {_PHONE_SQL} AS phone
           FROM (SELECT *, regexp_replace(lead_phone, '[^0-9]', '', 'g') AS d FROM ({LEAD_SHEET_LATEST_SQL}))),
p AS (SELECT patient_id, {_PHONE_SQL} AS phone
      FROM (SELECT *, regexp_replace(mobile_number, '[^0-9]', '', 'g') AS d FROM patient_registration))
SELECT l.lead_id, p.patient_id, l.phone FROM l JOIN p ON l.phone = p.phone""",
}

LEAD_SHEET_LATEST_SQL = _SQL["lead_sheet_latest"]
LEAD_SHEET_INDEX_SQL = _SQL["lead_sheet_index"]
LEADS_IN_STAGE_RANGE_SQL = _SQL["leads_in_stage_range"]
LEAD_STAGE_PAGE_SQL = _SQL["lead_stage_page"]
LEAD_STAGE_COUNTS_SQL = _SQL["lead_stage_counts"]
LEAD_PHONE_PATIENT_MATCH_SQL = _SQL["lead_phone_patient_match"]
