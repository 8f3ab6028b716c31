"""The shop tables as files for a relational database that enforces keys and references."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.model import FOREIGN_KEYS, TABLE_NAMES, ShopTables
from salescope.operators.joins import join_small
from salescope.session import checkpoint_root
from salescope.sources.sinks import read_csv_export, replace_csv_tables


def judge_references(tables: ShopTables) -> dict[str, DataFrame]:
    """Each table's rows with ``lacks``, an array that names the references without a parent row; empty for rows that can stay.

    Parents are judged first: a row whose parent is an orphan itself lacks it too. References are compared once each, however many
    rows make them. Usually few lack their parent, and the rows stay where they are when these are joined back.
    """
    judged: dict[str, DataFrame] = {}
    for name in TABLE_NAMES:
        rows, lacks = tables.table(name), []
        for number, key in enumerate(key for key in FOREIGN_KEYS if key.child_table == name):
            missing = f"_missing_{number}"
            parents = judged[key.parent_table].where(F.size("lacks") == 0).select(F.col(key.parent_column).alias(key.child_column))
            references = tables.table(name).select(key.child_column).dropna().distinct()
            orphaned = references.join(parents, key.child_column, "left_anti").withColumn(missing, F.lit(True)).checkpoint(eager=True)
            rows = join_small(rows, orphaned, key.child_column, "left")
            lacks.append(F.when(F.col(missing).isNotNull() | F.col(key.child_column).isNull(), F.lit(f"{key.child_column} isn't in {key.parent_table}")))
        reasons = F.array_compact(F.array(*lacks)) if lacks else F.array().cast("array<string>")
        judged[name] = rows.select(*tables.table(name).columns, reasons.alias("lacks")).checkpoint(eager=True)
    return judged


def export_for_database(tables: ShopTables, out_dir: str) -> DataFrame:
    """Write clean ``tables`` as CSV without orphans, in place of the last export; ``table_name``, ``rows_in``, ``orphans`` and ``rows_out``.

    ``tables`` are as :func:`~salescope.plans.cleaning.clean_shop_tables` stores them. The files can be loaded in the order of the
    returned rows, with all keys and references enforced. Orphans go to ``orphans/<export>/<table>.parquet`` in ``out_dir``, each
    with what it ``lacks``. ``rows_out`` counts the rows of the written files.
    :func:`~salescope.sources.sinks.current_csv_tables` tells where the files of the last complete export lie.
    """
    spark, out, export = tables.categories.sparkSession, out_dir.rstrip("/"), uuid.uuid4().hex
    checkpoint_root(spark)
    judged, stays = judge_references(tables), F.size("lacks") == 0
    for name, rows in judged.items():
        rows.where(~stays).write.parquet(f"{out}/orphans/{export}/{name}.parquet")
    files = replace_csv_tables(ShopTables(**{name: rows.where(stays).drop("lacks") for name, rows in judged.items()}), out, export)
    counts = []
    for name, rows in judged.items():
        given, orphans = rows.agg(F.count(F.lit(1)), F.count_if(~stays)).first()
        counts.append((name, given, orphans, read_csv_export(spark, files[name]).count()))
    return spark.createDataFrame(counts, "table_name string, rows_in bigint, orphans bigint, rows_out bigint").coalesce(1)
