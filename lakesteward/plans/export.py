"""Export each company's metrics as sheets to the lake's dated output zone."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.config import DEFAULTS, REPORT_KEY, Settings
from lakesteward.frames import union_by_name, estimate_partition_count
from lakesteward.functions.names import company_key
from lakesteward.functions.times import as_utc
from lakesteward.operators.ingestion import dated_folder
from lakesteward.operators.skew import deduplicate_sorted, lookup
from lakesteward.session import run_concurrently
from lakesteward.sources.lake import Lake
from lakesteward.sources.scratch import materialize, scratch_scope
from lakesteward.sources.sheets import (
    SHEET_COLUMN,
    WORKSHEET_ROWS,
    sheet_location,
    sheet_name,
    write_sheets,
)
from lakesteward.sources.warehouse import Warehouse

# Target fill ratio for each part of a sheet. Rows are assigned by hash, so leave headroom for uneven distribution.
_PART_FILL_RATIO = 0.9


@scratch_scope()
def export_company_metrics(
    lake: Lake, warehouse: Warehouse, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one deduplicated sheet per company and metric table, and return the day's sheet index.

    Each run writes a new edition folder and then points the index, `company_export_<YYYYMMDD>`, at it. The previous
    edition is deleted by the lake's remover; if there is none, it remains until the zone's retention period ends.
    """
    edition_path = (
        f"{dated_folder(settings.export_zone, as_of)}/edition-{uuid4().hex[:12]}"
    )

    def export_table(name: str) -> DataFrame:
        return publish_sheets(
            deduplicate_sorted(warehouse.read(name), REPORT_KEY),
            name,
            f"{lake.store.uri}/{edition_path}",
        )

    index = warehouse.table(f"company_export_{as_utc(as_of):%Y%m%d}")
    previous_edition = index.last_note("edition")
    sheets = index.replace(
        union_by_name(
            run_concurrently(warehouse.spark, export_table, settings.metric_tables)
        ),
        edition=edition_path,
    )
    if previous_edition and lake.store.remover:
        # List the store directly, because an inventory report may predate the previous edition.
        lake.expire(Lake(lake.spark, lake.store).list_objects(previous_edition))
    return sheets


def publish_sheets(
    df: DataFrame,
    table_name: str,
    edition_uri: str,
    worksheet_rows: int = WORKSHEET_ROWS,
) -> DataFrame:
    """Write the deduplicated `df` to `<edition_uri>/<table_name>`, one sheet per company, and return sheet metadata.

    A sheet is a single file unless it exceeds `worksheet_rows`. It is then split into `parts`, which different tasks
    write to folders ending in `-part1`, `-part2` and so on, and its `location` ends in `-part*`.
    """
    folder = f"{edition_uri}/{table_name}"
    row_count = F.col("exported_rows")
    num_parts = F.col("parts")
    keyed = materialize(df).withColumn(
        "company_key", F.coalesce(company_key(F.col("company")), F.lit(""))
    )
    sheets = materialize(
        keyed.groupBy("company_key", F.lit(table_name).alias("table_name"))
        .agg(
            F.count("*").alias("exported_rows"),
            F.count_distinct("hash").alias("report_count"),
        )
        .withColumn(
            "parts",
            F.when(
                row_count > worksheet_rows,
                F.ceil(row_count / worksheet_rows / _PART_FILL_RATIO),
            ).otherwise(1),
        )
    )

    def build_part_name(part: Column) -> Column:
        return F.concat_ws(
            "-part", sheet_name(F.col("company_key")), F.when(num_parts > 1, part)
        )

    output_df = lookup(
        keyed,
        materialize(sheets.where(num_parts > 1).select("company_key", num_parts)),
        ["company_key"],
    )
    output_df = output_df.select(
        *df.columns,
        build_part_name(F.pmod(F.xxhash64(*df.columns), num_parts) + 1).alias(
            SHEET_COLUMN
        ),
    )
    write_sheets(
        output_df, folder, estimate_partition_count(df.sparkSession, keyed.count())
    )
    return sheets.withColumn(
        "location", sheet_location(folder, build_part_name(F.lit("*")))
    )
