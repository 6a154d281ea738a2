"""Upserting a batch of order lines into the star schema.

Dimensions are slowly changing type 1: a natural key already present has
its other attributes overwritten (a NULL in the batch overwrites too), a new
key is inserted with a new surrogate id, and rows the batch does not name
keep every value. The fact is keyed by (product, craftsman, customer,
created date) and upserted the same way.

When one key arrives with several candidate values, the winner is the
greatest candidate with NULL lowest, taken with a ``max`` over a struct: an
aggregate that combines map-side, so a hot key never gathers its lines in
one task. ``touch='always'`` stamps every named row with the load time;
``touch='changed'`` stamps only rows whose values
really change, which keeps the next report refresh small.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnmart.functions import key_digest, key_text, wall_time
from kilnmart.operators.keys import ID_BASE, assign_ids, fill_ids, max_id
from kilnmart.sources.store import cut_lineage
from kilnmart.schemas import (
    CRAFTSMAN_KEY,
    CUSTOMER_KEY,
    FACT_KEY,
    F_ORDER_COLS,
    PRODUCT_KEY,
    WAREHOUSE_COLUMNS,
)


@dataclass(frozen=True)
class Entity:
    """How one dimension is keyed and what a batch may overwrite."""

    name: str
    table: str
    id_col: str
    key: list[str]
    attrs: list[str]

    @property
    def columns(self) -> list[str]:
        return WAREHOUSE_COLUMNS[self.table]


CRAFTSMAN = Entity(
    "craftsman",
    "d_craftsman",
    "craftsman_id",
    CRAFTSMAN_KEY,
    ["craftsman_address", "craftsman_birthday"],
)
PRODUCT = Entity("product", "d_product", "product_id", PRODUCT_KEY, ["product_type"])
CUSTOMER = Entity(
    "customer",
    "d_customer",
    "customer_id",
    CUSTOMER_KEY,
    ["customer_address", "customer_birthday"],
)
ENTITIES = {e.table: e for e in (CRAFTSMAN, PRODUCT, CUSTOMER)}

FACT_ATTRS = ["order_completion_date", "order_status"]


def _changed(attrs: list[str], old: str, new: str) -> Column:
    """True when any attribute differs, NULL versus a value included."""
    return reduce(
        lambda a, b: a | b,
        [~F.col(f"{old}.{a}").eqNullSafe(F.col(f"{new}.{a}")) for a in attrs],
    )


def candidates(lines: DataFrame, entity: Entity) -> DataFrame:
    """Distinct attribute sets the batch sends per natural key, with line counts."""
    return lines.groupBy(*entity.key, *entity.attrs).agg(F.count(F.lit(1)).alias("n_lines"))


def chosen_values(lines: DataFrame, entity: Entity) -> DataFrame:
    """One winning attribute set per natural key: the greatest, NULL lowest."""
    return lines.groupBy(*entity.key).agg(F.max(F.struct(*entity.attrs)).alias("new"))


def merge_dimension(
    dim: DataFrame,
    lines: DataFrame,
    entity: Entity,
    load_ts: dt.datetime,
    touch: str = "always",
) -> DataFrame:
    """The dimension after upserting the batch's entities (type 1, no history)."""
    pending = merge_dimension_pending(dim, lines, entity, load_ts, touch)
    return fill_ids(cut_lineage(pending), entity.key, entity.id_col)


def merge_dimension_pending(
    dim: DataFrame,
    lines: DataFrame,
    entity: Entity,
    load_ts: dt.datetime,
    touch: str = "always",
) -> DataFrame:
    """The merged dimension with inserted rows not yet numbered.

    Inserted rows have a NULL id; ``_id_base`` holds the largest existing id,
    so ``fill_ids`` can number them once the rows are stored.
    """
    base = F.lit(max_id(dim, entity.id_col)).cast("long").alias(ID_BASE)
    chosen = chosen_values(lines, entity)
    return _upserted(dim, chosen, entity.key, entity.attrs, entity.columns, load_ts, touch).select("*", base)


def _upserted(
    table: DataFrame,
    chosen: DataFrame,
    key: list[str],
    attrs: list[str],
    columns: list[str],
    load_ts: dt.datetime,
    touch: str,
) -> DataFrame:
    """``table`` with the attributes in ``chosen.new`` put in by ``key``; new keys have NULL ids.

    One join finds both the rows to update and the keys to insert, so that the
    table's rows move once.
    """
    old = table.select(*columns, F.lit(True).alias("_held")).alias("old")
    merged = old.join(chosen.alias("b"), key, "full_outer")
    inserted, hit = F.col("old._held").isNull(), F.col("b.new").isNotNull()
    stamp = hit if touch == "always" else inserted | (hit & _changed(attrs, "old", "b.new"))
    return merged.select(
        *[
            F.when(hit, F.col(f"b.new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
            if c in attrs
            else F.when(stamp, wall_time(load_ts)).otherwise(F.col("old.load_dttm")).alias(c)
            if c == "load_dttm"
            else F.col(c)
            for c in columns
        ]
    )


def new_entity_ids(dim: DataFrame, lines: DataFrame, entity: Entity) -> DataFrame:
    """Ids the merge would give the batch's keys absent from the dimension."""
    new_keys = lines.select(*entity.key).distinct().join(
        dim.select(*entity.key), entity.key, "left_anti"
    )
    return assign_ids(new_keys, entity.key, entity.id_col, max_id(dim, entity.id_col)).select(
        *entity.key, entity.id_col
    )


def natural_key_conflicts(lines: DataFrame, entities=(CRAFTSMAN, CUSTOMER, PRODUCT)) -> DataFrame:
    """Natural keys the batch sends with two or more attribute sets."""
    parts = []
    for e in entities:
        per_key = candidates(lines, e).groupBy(*e.key).agg(
            F.count(F.lit(1)).alias("n_versions"), F.sum("n_lines").alias("n_lines")
        )
        parts.append(
            per_key.where(F.col("n_versions") >= 2).select(
                F.lit(e.name).alias("entity"),
                key_text(*e.key).alias("natural_key"),
                "n_versions",
                F.col("n_lines").cast("long"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def dimension_changes(dim: DataFrame, lines: DataFrame, entity: Entity) -> DataFrame:
    """Existing rows whose attributes the batch changes: one row per changed attribute."""
    chosen = chosen_values(lines, entity)
    matched = dim.alias("old").join(chosen.alias("b"), entity.key)
    changes = F.array(
        *[
            F.struct(
                F.lit(a).alias("attribute"),
                F.col(f"old.{a}").cast("string").alias("old_value"),
                F.col(f"b.new.{a}").cast("string").alias("new_value"),
                (~F.col(f"old.{a}").eqNullSafe(F.col(f"b.new.{a}"))).alias("changed"),
            )
            for a in entity.attrs
        ]
    )
    return (
        matched.select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.id_col).alias("id"),
            F.explode(changes).alias("c"),
        )
        .where("c.changed")
        .select("entity", "id", "c.attribute", "c.old_value", "c.new_value")
    )


def resolve_keys(
    lines: DataFrame, craftsmen: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Swap each line's natural keys for surrogate ids from the merged dimensions.

    Inner joins: a key held by two dimension rows yields two rows. The lines move
    once for each dimension, so they carry digests of their keys, not the texts. The
    source order id is kept as ``source_order_id``; other source ids are dropped.
    """
    tables = [(CRAFTSMAN, craftsmen), (PRODUCT, products), (CUSTOMER, customers)]
    resolved = lines.select(
        *[key_digest(*e.key).alias(f"_{e.name}") for e, _ in tables],
        "order_created_date",
        "order_completion_date",
        "order_status",
        F.col("order_id").alias("source_order_id"),
    )
    for e, table in tables:
        resolved = resolved.join(table.select(e.id_col, key_digest(*e.key).alias(f"_{e.name}")), f"_{e.name}")
    return resolved.select(*FACT_KEY, *FACT_ATTRS, "source_order_id")


def chosen_orders(resolved: DataFrame) -> DataFrame:
    """Per fact key the winning (completion date, status): latest date, then
    greatest status, NULL lowest in both."""
    return resolved.groupBy(*FACT_KEY).agg(F.max(F.struct(*FACT_ATTRS)).alias("new"))


def fact_key_conflicts(resolved: DataFrame) -> DataFrame:
    """Fact keys sent under several source order ids or with several versions."""
    # Few keys are in conflict; counting distinct values copies each line, so only theirs are counted.
    version = F.struct(*FACT_ATTRS)
    several = (F.min("source_order_id") < F.max("source_order_id")) | (F.min(version) < F.max(version))
    suspects = resolved.groupBy(*FACT_KEY).agg(several.alias("several")).where("several").select(*FACT_KEY)
    same_key = reduce(lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in FACT_KEY])
    per_key = resolved.alias("r").join(suspects.alias("s"), same_key, "left_semi").groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("source_order_id").alias("n_order_ids"),
        F.count_distinct(F.struct(*FACT_ATTRS)).alias("n_versions"),
    )
    return per_key.where((F.col("n_order_ids") >= 2) | (F.col("n_versions") >= 2))


def merge_fact(
    fact: DataFrame,
    resolved: DataFrame,
    load_ts: dt.datetime,
    touch: str = "always",
) -> DataFrame:
    """The fact after upserting the resolved batch, new rows numbered."""
    pending = merge_fact_pending(fact, resolved, load_ts, touch)
    return fill_ids(cut_lineage(pending), FACT_KEY, "order_id")


def merge_fact_pending(
    fact: DataFrame,
    resolved: DataFrame,
    load_ts: dt.datetime,
    touch: str = "always",
    start_id: int | None = None,
) -> DataFrame:
    """The fact rows of ``fact`` after the upsert, inserted rows not yet numbered.

    ``fact`` may be only the months the batch touches; ``start_id`` must then
    be the largest order id of the whole table. Inserted rows have a NULL
    ``order_id`` and ``_id_base`` holds the base for ``fill_ids``.
    """
    start = max_id(fact, "order_id") if start_id is None else start_id
    base = F.lit(start).cast("long").alias(ID_BASE)
    chosen = chosen_orders(resolved)
    return _upserted(fact, chosen, FACT_KEY, FACT_ATTRS, F_ORDER_COLS, load_ts, touch).select("*", base)


def status_transitions(fact: DataFrame, resolved: DataFrame) -> DataFrame:
    """How the batch moves existing fact rows between statuses, NULL kept as a value."""
    chosen = chosen_orders(resolved)
    return (
        fact.join(chosen, FACT_KEY)
        .groupBy(
            F.col("order_status").alias("old_status"),
            F.col("new.order_status").alias("new_status"),
        )
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
