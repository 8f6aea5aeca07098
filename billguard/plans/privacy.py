"""Removing deleted users from the stored models without changing revenue or subscriber totals."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billguard.operators.store import ModelStore
from billguard.sources.feeds import RawTables, live

#: Query that builds a model, its stored table, and whether the rows of deleted users go or stay under a pseudonym.
PERSONAL_MODELS = (
    ("build_users", "users", "remove"),
    ("build_payment_methods", "payment_methods", "remove"),
    ("build_subscriptions", "subscriptions", "rename"),
    ("build_ledger", "ledger", "rename"),
)

#: Most deleted users whose ids are sent to every task, rather than shuffling the models by user.
BROADCAST_USERS = 500_000


def deleted_users(raw: RawTables) -> DataFrame:
    """Ids of users that have a tombstone and no record left."""
    users = raw.read("user_records")
    gone = users.where("record is null and messageBrokerKey is not null").select(F.col("messageBrokerKey").alias("deleted_id")).distinct()
    kept = live(users).select(F.col("record.user.userId").alias("kept_id"))
    return gone.join(kept, F.col("deleted_id") == F.col("kept_id"), "left_anti")


def pseudonym(user_id: str | Column, secret: str) -> Column:
    """A lasting name for a user that can't be traced back, or made, without ``secret`` (HMAC-SHA256)."""
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = (F.col(user_id) if isinstance(user_id, str) else user_id).cast("binary")
    return F.concat(F.lit("erased-"), F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256))


def listed_ids(deleted: DataFrame) -> DataFrame:
    """The distinct ids of a one-column table as ``_deleted``, stored, and marked for broadcast if they are few."""
    ids = deleted.select(F.col(deleted.columns[0]).alias("_deleted")).distinct().checkpoint()
    return F.broadcast(ids) if ids.count() <= BROADCAST_USERS else ids


def erase_deleted_users(models: ModelStore, deleted: DataFrame, secret: str) -> DataFrame:
    """Replace the stored models by ones without the ``deleted`` users, and count the rows changed per model.

    Users and payment methods lose their rows. Subscriptions and payments keep
    theirs under a pseudonym, so counts and amounts stay. Models that hold none of
    the users are left as they are, so a second run changes nothing. Earlier versions
    of the models still hold the ids until a retention job deletes them.
    """
    deleted = listed_ids(deleted)
    hit = F.col("user_id") == F.col("_deleted")
    counts = []
    for query, table, action in PERSONAL_MODELS:
        rows = models.read(table)
        found = rows.join(deleted, hit, "left_semi").count()
        if found:
            if action == "remove":
                cleaned = rows.join(deleted, hit, "left_anti")
            else:
                gone = F.col("_deleted").isNotNull()
                renamed = {"user_id": F.when(gone, pseudonym("user_id", secret)).otherwise(F.col("user_id"))}
                if "user_email" in rows.columns:
                    renamed["user_email"] = F.when(~gone, F.col("user_email"))
                cleaned = rows.join(deleted, hit, "left").withColumns(renamed).select(*rows.columns)
            if not models.replace(table, cleaned).join(deleted, hit, "left_semi").isEmpty():
                raise RuntimeError(f"stored model {table!r} still holds deleted users")
        counts.append((query, found if action == "remove" else 0, found if action == "rename" else 0))
    return deleted.sparkSession.createDataFrame(counts, "model string, rows_removed bigint, rows_pseudonymized bigint")
