"""Shared fixtures: one local session, the test-table folder, and raw-row builders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1. Hand-built
rows reuse the schemas of the smallest raw tables, so a test writes only the
fields it cares about and every other field is null.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from billguard.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = local_session(cores=4, shuffle_partitions=8, app="billguard-tests")
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="billguard-tests-ckpt-"))
    return s


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="billguard-test-")


@pytest.fixture(scope="session")
def raw_schemas(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    names = [
        "payment_transactions", "subscription_records", "payment_method_records", "user_records", "price_plans",
        "products", "campaigns", "payment_attempts", "legacy_exports", "import_states", "legacy_mappings",
    ]
    return {n: spark.read.parquet(os.path.join(folder, f"{n}.parquet")).schema for n in names}


class TableFolder:
    """Writes hand-built raw tables into a scratch folder laid out like the landing folder."""

    ENTITY = {
        "payment_transactions": "transaction",
        "subscription_records": "subscription",
        "payment_method_records": "paymentMethod",
        "user_records": "user",
        "price_plans": "priceplan",
        "products": "product",
        "campaigns": "campaign",
    }

    def __init__(self, spark, schemas, root):
        self.spark = spark
        self.schemas = schemas
        self.root = root

    def write(self, table: str, rows: list[dict]) -> None:
        self.spark.createDataFrame(rows, self.schemas[table]).coalesce(1).write.parquet(
            os.path.join(self.root, f"{table}.parquet")
        )

    def entities(self, table: str, entities: list[dict | None], region: str = "AMER", key: str | None = None) -> None:
        """Wrap entity dicts in the envelope; ``None`` gives a tombstone."""
        entity = self.ENTITY[table]
        rows = []
        for i, e in enumerate(entities):
            row = {"messageBrokerKey": (e or {}).get(key or "id") or f"k{i}", "tenant": "t1", "market": None,
                   "kafkaHeaders": {"tenant": "t1", "homeMarket": "TG_MARKET_UNITED_STATES"},
                   "record": None if e is None else {entity: e}}
            if "sourceRegion" in self.schemas[table].fieldNames():
                row["sourceRegion"] = (e or {}).pop("_region", region) if e else region
            rows.append(row)
        self.write(table, rows)

    def empty(self, *tables: str) -> None:
        for t in tables:
            self.write(t, [])


@pytest.fixture()
def tables(spark, raw_schemas, scratch):
    return TableFolder(spark, raw_schemas, scratch)
