"""Load each launch's provider and programs, which are in the feed but not in the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from launchyard.feed.pages import validate_pages
from launchyard.functions.conversions import try_cast_leaf
from launchyard.functions.paging import first_ordinal
from launchyard.functions.strict_json import (
    entries_of,
    is_object,
    leaves_of,
    parse_usual,
    spellings,
)
from launchyard.model import Table
from launchyard.operators.picking import first_per_key
from launchyard.operators.skew import lookup
from launchyard.plans.screening import REJECTED_PAGES, save_rejected_pages
from launchyard.sources.folders import ScratchDir
from launchyard.sources.page_files import read_distinct_pages
from launchyard.sources.warehouse import Warehouse

PROVIDERS = Table.of("providers", provider_id="bigint", provider_name="string")
PROGRAMS = Table.of("programs", program_id="bigint", program_name="string")
LAUNCH_PROVIDERS = Table.of(
    "launch_providers", launch_id="bigint", provider_id="bigint"
)
LAUNCH_PROGRAMS = Table.of("launch_programs", launch_id="bigint", program_id="bigint")


def _build_entity_refs_expr() -> str:
    """Build SQL to extract the raw `provider` and `program` ids and names per record in `body`."""
    ref_schema = "struct<id string, name string>"
    page_schema = (
        f"results array<struct<provider {ref_schema}, program array<{ref_schema}>>>"
    )
    provider_expr = leaves_of("one", ["provider.id", "provider.name"])
    programs_expr = f"transform({entries_of('one', 'program')}, p -> {leaves_of('p', ['id', 'name'])})"
    fallback_expr = f"""transform({entries_of(spellings("body"), "results")}, one -> struct(
        {provider_expr}.provider AS provider, IF({is_object("one")}, {programs_expr}, NULL) AS program))"""
    return f"coalesce({parse_usual('body', page_schema, ['id', 'name'])}.results, {fallback_expr})"


def _convert_entity_ref(table: Table, ref_column: str) -> list[str]:
    return [
        f"{try_cast_leaf(field, f'{ref_column}.{leaf}')} AS {field.name}"
        for field, leaf in zip(table.fields, ("id", "name"))
    ]


def _deduplicate_entities(df: DataFrame, table: Table, *order_by: str) -> DataFrame:
    return first_per_key(df.dropna(subset=table.key), [table.key], order_by).select(
        *table.columns
    )


def load_providers_and_programs(
    spark: SparkSession, source: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load providers, programs and their bridge tables, and return them joined by launch.

    As in a full refresh, pages are validated and `launch_id` is the record's ordinal.
    Each id keeps the name from its first occurrence. References without a valid id are ignored.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    entries = validate_pages(read_distinct_pages(spark, source)).selectExpr(
        "page_no",
        "fetched_at",
        "IF(reason IS NULL, NULL, body) AS body",
        "reason",
        "faults",
        f"posexplode_outer(IF(reason IS NULL, {_build_entity_refs_expr()}, NULL)) AS (index, record)",
    )
    with ScratchDir(spark) as scratch, warehouse.replacing() as write:
        staged = scratch.keep(entries)
        rejected = staged.where("reason IS NOT NULL").select(*REJECTED_PAGES.columns)
        save_rejected_pages(warehouse, rejected.hint("rebalance"))
        records = staged.dropna(subset="index").select(
            (first_ordinal() + col("index")).alias("launch_id"), "record.*"
        )
        provider_refs = records.selectExpr(
            "launch_id", *_convert_entity_ref(PROVIDERS, "provider")
        )
        exploded = records.selectExpr(
            "launch_id", "posexplode(program) AS (place, entry)"
        )
        program_refs = exploded.selectExpr(
            "launch_id", "place", *_convert_entity_ref(PROGRAMS, "entry")
        )
        write(
            {
                PROVIDERS: _deduplicate_entities(provider_refs, PROVIDERS, "launch_id"),
                PROGRAMS: _deduplicate_entities(
                    program_refs, PROGRAMS, "launch_id", "place"
                ),
            }
        )
        write(
            {
                LAUNCH_PROVIDERS: provider_refs.select(*LAUNCH_PROVIDERS.columns),
                LAUNCH_PROGRAMS: program_refs.select(*LAUNCH_PROGRAMS.columns)
                .dropna()
                .distinct(),
            }
        )
    launches = warehouse.read(LAUNCH_PROVIDERS)
    joined = launches.join(warehouse.read(LAUNCH_PROGRAMS), "launch_id", "left")
    for table in (PROGRAMS, PROVIDERS):
        joined = lookup(
            joined, warehouse.read(table), [table.key], spread_by="launch_id"
        )
    return joined.select("launch_id", *PROGRAMS.columns, *PROVIDERS.columns)
