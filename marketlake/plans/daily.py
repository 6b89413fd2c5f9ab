"""The daily run: bond tables, end-of-day prices and the offering registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import DEFAULT_DATA_SOURCE
from marketlake.plans.bonds import BondPlan
from marketlake.plans.exports import export_bond_tables, export_eod_prices, read_bond_coupons, update_registry
from marketlake.plans.ipos import IpoPlan
from marketlake.plans.prices import PricePlan
from marketlake.sources.registry import registry_entries, read_registry_store, store_versions
from marketlake.sources.sinks import read_rejects
from marketlake.sources.tables import load_table


def market_data_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    as_of: dt.date,
    data_source: str = DEFAULT_DATA_SOURCE,
    issue_only: bool = True,
) -> DataFrame:
    """Run the three jobs for one run date into ``out_dir``.

    Writes ``security`` and ``security_coupon``, ``eod_prices``, a new
    version of the ``registry`` store and one ``rejects`` table (partitioned
    by run date and pipeline). The registry starts from the latest stored
    version, or from the landed ``ipo_store`` entries when the store is
    empty. Returns one row per output: its name, the run date and the rows
    written.
    """
    root = out_dir.rstrip("/")
    pages = load_table(spark, tables_dir, "page_snapshots")
    bonds = BondPlan(load_table(spark, tables_dir, "disclosure_feed"), pages, as_of, issue_only)
    prices = PricePlan(
        load_table(spark, tables_dir, "price_requests"),
        load_table(spark, tables_dir, "price_bars"),
        load_table(spark, tables_dir, "holidays"),
        as_of,
        data_source,
    )
    store = f"{root}/registry"
    if store_versions(spark, store):
        entries = registry_entries(read_registry_store(spark, store))
    else:
        entries = load_table(spark, tables_dir, "ipo_store")
    securities = export_bond_tables(bonds, root, as_of)
    eod = export_eod_prices(prices, root, as_of)
    registry = update_registry(IpoPlan(pages, entries), store, f"{root}/rejects", as_of)
    outputs = {
        "security": securities,
        "security_coupon": read_bond_coupons(spark, root, as_of),
        "eod_prices": eod,
        "registry": registry,
        "rejects": read_rejects(spark, f"{root}/rejects", as_of),
    }
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), F.lit(as_of).alias("run_date"), "rows")
        for name, df in outputs.items()
    ]
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    return summary
