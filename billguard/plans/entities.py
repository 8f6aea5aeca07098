"""Configuration-driven entity tables.

Each entity names its raw table, the entity inside the envelope, the regions
whose feeds it unions, the platform label and a named transform. Building an
entity unions its regional feeds, flattens all nesting, applies the transform
(identity when the name is unknown) and stores the result partitioned by
region and platform, so readers prune to the partitions they need.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from billguard.functions.columns import (
    PROVIDER_PREFIX,
    STATUS_PREFIX,
    TRANSACTION_TYPE_PREFIX,
)
from billguard.functions.nested import flatten_dataframe
from billguard.operators.store import ModelStore
from billguard.sources.feeds import REGIONS, RawTables, combine_regional_sources


@dataclass(frozen=True)
class EntityConfig:
    table: str
    entity: str
    platform: str
    transform: str = "identity"
    regions: tuple[str, ...] = REGIONS


DEFAULT_ENTITIES = {
    "payment_transactions": EntityConfig("payment_transactions", "transaction", "commerce", "strip_enum_prefixes"),
    "subscription_records": EntityConfig("subscription_records", "subscription", "commerce", "strip_enum_prefixes"),
    "payment_method_records": EntityConfig("payment_method_records", "paymentMethod", "commerce", "strip_enum_prefixes"),
    "user_records": EntityConfig("user_records", "user", "identity"),
}

# Enum prefixes, and the fields that hold enum codes; ids, e-mails and free text stay as they are.
ENUM_PREFIXES = (PROVIDER_PREFIX, TRANSACTION_TYPE_PREFIX, STATUS_PREFIX)

ENUM_FIELDS = ("provider", "paymentProvider", "type", "status")


def strip_enum_prefixes(df: DataFrame) -> DataFrame:
    """Remove enum prefixes from the flattened columns of enum fields."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType) and f.name.rsplit("_", 1)[-1] in ENUM_FIELDS:
            for prefix in ENUM_PREFIXES:
                c = F.replace(c, F.lit(prefix), F.lit(""))
        cols.append(c.alias(f.name))
    return df.select(*cols)


TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "identity": lambda df: df,
    "strip_enum_prefixes": strip_enum_prefixes,
}


def union_and_flatten(raw: RawTables, cfg: EntityConfig) -> DataFrame:
    """Regional feeds of an entity, unioned and flattened, with the platform tag."""
    sources = [f"{r.lower()}_{cfg.table}" for r in cfg.regions]
    combined = combine_regional_sources(cfg.entity, sources, raw.feed_reader(cfg.table))
    return flatten_dataframe(combined.withColumn("platform", F.lit(cfg.platform)))


def build_entity(raw: RawTables, store: ModelStore, name: str, entities=None) -> DataFrame:
    """Build and store one configured entity, partitioned by region and platform."""
    entities = DEFAULT_ENTITIES if entities is None else entities
    cfg = entities[name]
    flat = union_and_flatten(raw, cfg)
    shaped = TRANSFORMS.get(cfg.transform, TRANSFORMS["identity"])(flat)
    return store.replace(f"entity_{name}", shaped, partition_by=("region", "platform"))
