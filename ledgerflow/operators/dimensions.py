"""Registries of participants and payment initiators, merged from change feeds.

Changes apply in (changed_at, change_id) order.  Whether a change applies
depends on whether its id exists at that moment, so the merge is a replay
per id over a window partitioned by the (normalised) id.  The feeds hold
registry edits, so each id has few changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.paging import number_rows

DEFAULT_CAP = 10000
PARTICIPANT_COLUMNS = ["dfsp_id", "name", "short_name", "email", "endpoint_url", "callback_url", "status",
                       "currency", "created_at"]
UPDATED_FIELDS = ["name", "short_name", "email", "endpoint_url", "callback_url", "status", "currency"]
INITIATOR_COLUMNS = ["pisp_id", "name", "short_name", "callback_url", "currency", "status", "note", "created_at"]


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def merge_participants(participants: DataFrame, changes: DataFrame):
    """Apply the participant change feed to the registry.

    Returns ``(registry, seeded_positions, rejects)``.  A create needs id,
    name and currency and a new id; it defaults the short name to the id and
    seeds a position with the given net debit cap (default 10000).  An
    update overwrites seven fields, nulls included; a callback change sets
    only the callback URL.  Changes to unknown ids are rejected.
    """
    base = participants.select(*PARTICIPANT_COLUMNS, F.upper("dfsp_id").alias("_key"),
                               F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("changed_at"),
                               F.lit(None).cast("bigint").alias("change_id"), F.lit("base").alias("op"),
                               F.lit(None).cast("decimal(18,4)").alias("net_debit_cap"))
    ch = changes.select(*[c for c in PARTICIPANT_COLUMNS if c != "created_at"],
                        F.col("changed_at").alias("created_at"), F.upper("dfsp_id").alias("_key"),
                        F.lit(1).alias("_src"), "changed_at", "change_id", "op", "net_debit_cap")
    ch = ch.withColumn("_key", F.when(F.col("_key") == "", None).otherwise(F.col("_key")))
    rows = base.unionByName(ch)
    w = Window.partitionBy("_key").orderBy("_src", "changed_at", "change_id")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    op = F.col("op")
    valid_create = ((op == "create") & ~_blank(F.col("dfsp_id")) & ~_blank(F.col("name"))
                    & ~_blank(F.col("currency")))
    # A create succeeds when no base row and no earlier successful create exists.  Creates
    # for one id are few, so the first valid create (with no base row) is the only one that lands.
    rows = rows.withColumn("_has_base", F.max((F.col("_src") == 0).cast("int")).over(Window.partitionBy("_key")) == 1)
    rows = rows.withColumn("_first_create", F.min(F.when(valid_create, F.struct("changed_at", "change_id"))).over(
        Window.partitionBy("_key")))
    created_here = valid_create & ~F.col("_has_base") & (F.struct("changed_at", "change_id") == F.col("_first_create"))
    exists_before = F.col("_has_base") | (F.col("_first_create").isNotNull()
                                          & (F.struct("changed_at", "change_id") > F.col("_first_create")))
    rows = rows.withColumn("_created_here", F.coalesce(created_here, F.lit(False))).withColumn(
        "_exists_before", F.coalesce(exists_before, F.lit(False)) & F.col("_key").isNotNull())
    applied = ((F.col("_src") == 0) | F.col("_created_here")
               | (op.isin("update", "callback") & F.col("_exists_before")))
    reason = (F.when(F.col("_src") == 0, None)
              .when(op == "create", F.when(~valid_create, "missing_field").when(~F.col("_created_here"), "duplicate_id"))
              .when(op.isin("update", "callback"), F.when(~F.col("_exists_before"), "unknown_id"))
              .otherwise("unknown_op"))
    rows = rows.withColumn("_applied", applied).withColumn("reject_reason", reason)
    rejects = rows.filter((F.col("_src") == 1) & ~F.col("_applied")).select(
        "change_id", "changed_at", "op", "dfsp_id", "reject_reason")
    good = rows.filter(F.col("_applied"))
    full = (F.col("_src") == 0) | (op == "create") | (op == "update")
    def latest(field: str) -> Column:
        if field == "callback_url":
            setter = full | (op == "callback")
        else:
            setter = full
        return F.last(F.when(setter, F.struct(F.col(field).alias("v"))), True).over(run)["v"]
    create_defaults = {"short_name": F.coalesce(F.when(~_blank(F.col("short_name")), F.col("short_name")),
                                                F.col("dfsp_id")),
                       "status": F.lit("ACTIVE")}
    for field, value in create_defaults.items():
        good = good.withColumn(field, F.when(op == "create", value).otherwise(F.col(field)))
    good = good.withColumn("dfsp_id", F.first(F.when((F.col("_src") == 0) | (op == "create"), F.col("dfsp_id")), True).over(run))
    good = good.withColumn("created_at", F.first(F.when((F.col("_src") == 0) | (op == "create"),
                                                        F.col("created_at")), True).over(run))
    for field in UPDATED_FIELDS:
        good = good.withColumn(f"_l_{field}", latest(field))
    good = good.withColumn("_last", F.lead("_src").over(w).isNull())
    registry = good.filter("_last").select("dfsp_id", *[F.col(f"_l_{f}").alias(f) for f in UPDATED_FIELDS],
                                           "created_at").select(*PARTICIPANT_COLUMNS)
    seeded = good.filter(F.col("_created_here")).select(
        F.upper("dfsp_id").alias("dfsp_id"), F.upper("currency").alias("currency"),
        F.coalesce("net_debit_cap", F.lit(DEFAULT_CAP).cast("decimal(18,4)")).cast("decimal(18,4)").alias("net_debit_cap"),
        F.lit(0).cast("decimal(28,4)").alias("current_position"),
        F.lit(0).cast("decimal(28,4)").alias("reserved_amount"))
    return registry, seeded, rejects


def merge_initiators(changes: DataFrame):
    """Build the initiator registry from its feed; returns ``(registry, rejects)``.

    A create needs id, name and callback URL and a new id; updates patch
    only non-null fields and never the currency; a delete sets INACTIVE.
    """
    ch = changes.withColumn("_key", F.col("pisp_id"))
    w = Window.partitionBy("_key").orderBy("changed_at", "change_id")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    op = F.col("op")
    order = F.struct("changed_at", "change_id")
    valid_create = (op == "create") & ~_blank(F.col("pisp_id")) & ~_blank(F.col("name")) & ~_blank(F.col("callback_url"))
    ch = ch.withColumn("_first_create", F.min(F.when(valid_create, order)).over(Window.partitionBy("_key")))
    created_here = F.coalesce(valid_create & (order == F.col("_first_create")), F.lit(False))
    exists_before = F.coalesce(F.col("_first_create").isNotNull() & (order > F.col("_first_create")), F.lit(False))
    applied = created_here | (op.isin("update", "delete") & exists_before)
    reason = (F.when(op == "create", F.when(~valid_create, "missing_field").when(~created_here, "duplicate_id"))
              .when(op.isin("update", "delete"), F.when(~exists_before, "unknown_id")).otherwise("unknown_op"))
    ch = ch.withColumn("_created_here", created_here).withColumn("_applied", applied).withColumn("reject_reason", reason)
    rejects = ch.filter(~F.col("_applied")).select("change_id", "changed_at", "op", "pisp_id", "reject_reason")
    good = ch.filter(F.col("_applied"))
    is_create, is_update, is_delete = op == "create", op == "update", op == "delete"
    patched = lambda field, value: F.last(F.when(is_create | (is_update & F.col(field).isNotNull()), value), True).over(run)
    good = good.select(
        "*",
        patched("name", F.col("name")).alias("_name"),
        patched("short_name", F.when(is_create, F.coalesce(F.when(~_blank(F.col("short_name")), F.col("short_name")),
                                                            F.col("pisp_id"))).otherwise(F.col("short_name"))).alias("_short"),
        patched("callback_url", F.col("callback_url")).alias("_cb"),
        patched("note", F.col("note")).alias("_note"),
        F.last(F.when(is_create, F.lit("ACTIVE")).when(is_delete, F.lit("INACTIVE"))
               .when(is_update & F.col("status").isNotNull(), F.col("status")), True).over(run).alias("_status"),
        F.first(F.when(is_create, F.struct("currency", "changed_at")), True).over(run).alias("_c"),
        F.lead("change_id").over(w).isNull().alias("_last"))
    registry = good.filter("_last").select(
        "pisp_id", F.col("_name").alias("name"), F.col("_short").alias("short_name"), F.col("_cb").alias("callback_url"),
        F.col("_c.currency").alias("currency"), F.col("_status").alias("status"), F.col("_note").alias("note"),
        F.col("_c.changed_at").alias("created_at"))
    return registry, rejects


def participant_directory(registry: DataFrame) -> DataFrame:
    """Participants by name (case ignored, ties by id), in full and as value/label pairs."""
    out = number_rows(registry, [F.lower("name").asc(), F.col("dfsp_id").asc()], name="ordinal")
    return out.select("ordinal", "dfsp_id", "name", F.col("dfsp_id").alias("value"), F.col("name").alias("label"),
                      "status", "currency")


def initiator_directory(registry: DataFrame) -> DataFrame:
    out = number_rows(registry, [F.col("created_at").desc(), F.col("pisp_id").asc()], name="ordinal")
    return out.select(*INITIATOR_COLUMNS, "ordinal")
