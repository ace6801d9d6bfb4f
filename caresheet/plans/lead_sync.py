"""Syncing the lead sheet with the CRM's lead API, as table operations.

The landed API records are mapped onto the sheet's eleven columns, reduced to
one current record per lead id (the most recently fetched), and merged into
the sheet: a known id updates its last sheet row in place, a new id is
appended after the last row. Pruning removes the rows of ids the CRM no
longer returns. A refresh does all of this in one run.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresheet.functions.text import sheet_key
from caresheet.plans.leads import (LEAD_STAGES, check_sheet_header, ensure_sheet_header, latest_leads, parse_responses,
                                   unnest_responses)
from caresheet.session import work_root
from caresheet.sources.published import PublishedTarget
from caresheet.sources.tables import LEAD_SHEET_COLUMNS, ClinicTables, table_path

LOG = logging.getLogger(__name__)

SHEET_ROW_COLUMNS = ("row_no",) + LEAD_SHEET_COLUMNS


def lead_field(*keys: str) -> Column:
    """The first present, non-NULL value among ``keys`` of a record's field map."""
    return F.coalesce(*[F.element_at(F.col("fields"), F.lit(k)) for k in keys])


def lead_id() -> Column:
    """A record's trimmed id: ``lead_id``, else ``id``."""
    return sheet_key(lead_field("lead_id", "id"))


def api_leads(records: DataFrame) -> DataFrame:
    """Current CRM record per lead id, in sheet columns, from records with the request and time they came with.

    The API has answered in three layouts: flat (``lead_id``, ``stage_id``,
    ...), renamed with nested values (``id``, ``mobile``, a ``stage`` object,
    a ``remarks`` list) and a sparse flat one. Each maps onto the sheet's
    columns; the most recently fetched record of an id wins.
    """
    stage = F.coalesce(lead_field("stage_id"), F.get_json_object(lead_field("stage"), "$.id"))
    remarks = F.array_join(F.from_json(lead_field("remarks"), "array<string>"), " | ")
    mapped = records.select(
        lead_id().alias("lead_id"),
        lead_field("lead_name", "name").alias("lead_name"),
        lead_field("lead_phone", "mobile").alias("lead_phone"),
        lead_field("lead_email", "email").alias("lead_email"),
        lead_field("lead_source", "source").alias("lead_source"),
        stage.alias("lead_stage"),
        lead_field("treatment").alias("treatment"),
        lead_field("created_at").alias("lead_created_at"),
        lead_field("nextcallback_at").alias("nextcallback_at"),
        F.coalesce(lead_field("comments"), remarks).alias("comments"),
        F.coalesce(lead_field("updated_at"), F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss")).alias("last_updated"),
        F.struct("fetched_at", "request_id", "position").alias("_seen"))
    current = (mapped.where(F.col("lead_id") != F.lit(""))
               .groupBy("lead_id").agg(F.max_by(F.struct(*LEAD_SHEET_COLUMNS[1:]), "_seen").alias("r"),
                                       F.min("_seen").alias("_first_seen")))
    return current.select("lead_id", *[F.col(f"r.{c}").alias(c) for c in LEAD_SHEET_COLUMNS[1:]], "_first_seen")


def number_rows(spark: SparkSession, df: DataFrame, order: list[str], start: int, name: str = "row_no") -> DataFrame:
    """Consecutive numbers ``start, start + 1, ...`` in ``order``, assigned without a single-partition step.

    Rows are range-partitioned and sorted; the partition sizes (one number per
    partition) give each partition its offset, and rows are numbered inside
    their partition. The partitioned rows are checkpointed so both passes see
    the same partitioning.
    """
    work_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id()).checkpoint())
    sizes = sorted((r["_part"], r["n"]) for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], start
    for part, n in sizes:
        offsets.append((part, running))
        running += n
    offsets_df = spark.createDataFrame(offsets or [(0, start)], "_part int, _offset long")
    within = Window.partitionBy("_part").orderBy(*order)
    return (ordered.join(F.broadcast(offsets_df), "_part")
            .withColumn(name, F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_part", "_offset"))


def upsert_sheet(spark: SparkSession, sheet: DataFrame, records: DataFrame) -> DataFrame:
    """The sheet after syncing: last rows of known ids updated, new ids appended in first-seen order.

    Rows of other ids, and earlier rows of known ids, are unchanged.
    """
    incoming = api_leads(records)
    keyed = sheet.withColumn("_key", sheet_key("lead_id"))
    last_rows = latest_leads(sheet).select(F.col("lead_id").alias("_key"), F.col("row_no").alias("_last_row"))
    marked = keyed.join(last_rows, "_key", "left").withColumn("_is_last", F.col("row_no") == F.col("_last_row"))
    updates = incoming.select(F.col("lead_id").alias("_key"), F.lit(True).alias("_matched"),
                              *[F.col(c).alias(f"_new_{c}") for c in LEAD_SHEET_COLUMNS[1:]])
    merged = marked.join(updates, "_key", "left")
    # Only the last row of a known id is updated; a field the CRM leaves empty keeps the sheet's value.
    apply = F.coalesce(F.col("_is_last"), F.lit(False)) & F.col("_matched").isNotNull()
    updated = merged.select(
        "row_no", "lead_id",
        *[F.when(apply, F.coalesce(F.col(f"_new_{c}"), F.col(c))).otherwise(F.col(c)).alias(c)
          for c in LEAD_SHEET_COLUMNS[1:]])
    new_ids = incoming.join(last_rows.withColumnRenamed("_key", "lead_id"), "lead_id", "left_anti")
    last = sheet.agg(F.max("row_no").alias("m")).first()["m"]
    first_row = (last if last is not None else 1) + 1
    appended = number_rows(spark, new_ids, ["_first_seen", "lead_id"], first_row).select(*SHEET_ROW_COLUMNS)
    return updated.select(*SHEET_ROW_COLUMNS).unionByName(appended)


def lead_sheet_upsert(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Sync the lead sheet with the landed lead-API responses; publish it when ``target`` is given."""
    t = ClinicTables(spark, source_dir)
    synced = upsert_sheet(spark, t.leads, unnest_responses(t.lead_responses, "request_id", "fetched_at"))
    if target:
        PublishedTarget(spark, target).publish(synced)
    return synced


def good_pages(pages: DataFrame) -> DataFrame:
    """Pages of the CRM's sweeps that hold a list of leads, even an empty one, with the list in ``leads``."""
    return parse_responses(pages).withColumn("leads", F.col("parsed.leads")).where("leads IS NOT NULL").drop(
        "parsed", "body")


def page_records(good: DataFrame) -> DataFrame:
    """One row per lead record on good pages."""
    return good.select("sweep_id", "stage_id", "fetched_at", "request_id", F.posexplode("leads").alias("position", "fields"))


def complete_sweeps(good: DataFrame, stages: Iterable[int] = LEAD_STAGES) -> DataFrame:
    """Sweeps that read every stage from its first page on, each full page followed by the next one."""
    stages = list(stages)
    begun = (good.where((F.col("page_offset") == 0) & F.col("stage_id").isin(stages))
             .groupBy("sweep_id").agg(F.countDistinct("stage_id").alias("stages")).where(F.col("stages") == len(stages)))
    page = ["sweep_id", "stage_id", "page_offset"]
    next_pages = (good.where((F.size("leads") >= F.col("page_limit")) & F.col("stage_id").isin(stages))
                  .select("sweep_id", "stage_id", (F.col("page_offset") + F.col("page_limit")).alias("page_offset")))
    cut_off = next_pages.join(good.select(*page), page, "left_anti")
    return begun.join(cut_off, "sweep_id", "left_anti").select("sweep_id")


def removed_leads(good: DataFrame, stages: Iterable[int] = LEAD_STAGES) -> DataFrame:
    """Ids of leads that sweeps returned once, but neither the latest complete sweep nor a later one."""
    latest = complete_sweeps(good, stages).agg(F.max("sweep_id")).first()[0]
    last_seen = (page_records(good).select(lead_id().alias("lead_id"), "sweep_id").where("lead_id != ''")
                 .groupBy("lead_id").agg(F.max("sweep_id").alias("last")))
    return last_seen.where(F.col("last") < F.lit(latest)).select("lead_id")


def stage_moves(good: DataFrame, stages: Iterable[int] = LEAD_STAGES) -> DataFrame:
    """Leads per pair of stages in each complete sweep and the complete sweep before it; NULL for new or gone leads."""
    records = page_records(good).withColumn("lead_id", lead_id()).where("lead_id != ''")
    stage_of = records.groupBy("sweep_id", "lead_id").agg(
        F.max_by("stage_id", F.struct("fetched_at", "request_id")).alias("stage"))
    # One row per sweep, so a single window over all of them is small.
    steps = (complete_sweeps(good, stages).withColumn("earlier", F.lag("sweep_id").over(Window.orderBy("sweep_id")))
             .where("earlier is not null"))
    after = stage_of.join(steps, "sweep_id").select("sweep_id", "lead_id", F.col("stage").alias("to_stage"))
    before = stage_of.withColumnRenamed("sweep_id", "earlier").join(steps, "earlier").select(
        "sweep_id", "lead_id", F.col("stage").alias("from_stage"))
    return (after.join(before, ["sweep_id", "lead_id"], "full").groupBy("sweep_id", "from_stage", "to_stage")
            .agg(F.count("*").alias("leads")))


def swept_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The good pages of all landed sweeps, parsed once and kept for every step that reads them."""
    work_root(spark)
    return good_pages(ClinicTables(spark, source_dir)["lead_sweep_pages"]).checkpoint()


def lead_stage_moves(spark: SparkSession, source_dir: str, stages: Iterable[int] = LEAD_STAGES) -> DataFrame:
    """How leads moved through the CRM's stages from one complete sweep to the next."""
    return stage_moves(swept_pages(spark, source_dir), stages)


def without_leads(sheet: DataFrame, removed: DataFrame) -> DataFrame:
    """Sheet rows but those of removed leads. Rows without an id stay."""
    gone = removed.select(F.col("lead_id").alias("_key"))
    keyed = sheet.withColumn("_key", sheet_key("lead_id"))
    return keyed.join(gone, "_key", "left_anti").select(*SHEET_ROW_COLUMNS)


def lead_sheet_prune_removed(spark: SparkSession, source_dir: str, target: str | None = None,
                             stages: Iterable[int] = LEAD_STAGES) -> DataFrame:
    """The lead sheet without the rows of leads the CRM no longer returns; published when ``target`` is given.

    Without a complete sweep every row stays, and so do leads that no sweep ever returned.
    """
    pruned = without_leads(ClinicTables(spark, source_dir).leads, removed_leads(swept_pages(spark, source_dir), stages))
    if target:
        PublishedTarget(spark, target).publish(pruned)
    return pruned


def refresh_sheet(spark: SparkSession, sheet: DataFrame, good: DataFrame, stages: Iterable[int] = LEAD_STAGES) -> DataFrame:
    """The sheet in line with all sweeps: removed leads deleted, known ones updated in place, new ones appended.

    Rows keep their numbers, so deleted ones leave gaps, and new ones follow the last number the sheet had.
    """
    removed = removed_leads(good, stages)
    current = page_records(good).withColumn("_id", lead_id()).join(
        removed.withColumnRenamed("lead_id", "_id"), "_id", "left_anti")
    return without_leads(upsert_sheet(spark, sheet, current), removed)


def lead_sheet_refresh(spark: SparkSession, source_dir: str, target: str | None = None,
                       stages: Iterable[int] = LEAD_STAGES) -> DataFrame:
    """The scheduled lead sync: bring the whole lead sheet in line with the CRM in one run.

    The sheet is the one published at ``target``, else the landed one, which gets
    its header if it is empty. The new sheet replaces the published one only after the
    whole run succeeded. Running it again changes nothing.
    """
    published = PublishedTarget(spark, target, fmt="parquet") if target else None
    sheet = published.read() if published else None
    if sheet is None:
        check_sheet_header(ensure_sheet_header(spark, table_path(source_dir, "leads"), fmt="parquet"))
        sheet = ClinicTables(spark, source_dir).leads
    check_sheet_header(sheet.columns)
    LOG.info("lead sheet: %d records before the refresh", sheet.count())
    refreshed = refresh_sheet(spark, sheet, swept_pages(spark, source_dir), stages)
    if not published:
        return refreshed
    published.publish(refreshed)
    return published.read()
