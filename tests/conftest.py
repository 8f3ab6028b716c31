"""Shared fixtures: one local Spark session and the folder of generated test tables."""

from __future__ import annotations

import os
import tempfile
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from salescope.model import SCHEMAS, ShopTables
from salescope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="salescope-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salescope-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def d(text: str | None) -> date | None:
    return None if text is None else date.fromisoformat(text)


def m(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def make_tables(spark, categories=(), products=(), customers=(), shop_orders=(), order_items=()) -> ShopTables:
    """A table bundle from Python rows in declared column order."""
    rows = {"categories": categories, "products": products, "customers": customers, "shop_orders": shop_orders, "order_items": order_items}
    return ShopTables(**{name: spark.createDataFrame(list(data), SCHEMAS[name]) for name, data in rows.items()})
