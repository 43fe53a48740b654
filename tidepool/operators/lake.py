"""Operators over lake objects (``object_key, run_id, landed_at, body``) and
the keyed upsert of the daily load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.records import as_field, int32_text, json_object, json_type, single_object, text_columns, with_text_record
from tidepool.operators.pins import changed_columns
from tidepool.operators.sequence import in_even_blocks, with_neighbors
from tidepool.schema import CONTRACT_FIELDS, KEY, VALUE_COLUMNS
from tidepool.session import stored


def body_problem(body: Column) -> Column:
    """Why a body is not one JSON object: 'empty', 'not_json', 'not_object' or
    'repeated_name'; NULL for a valid object. Only top-level names must differ."""
    keys = F.json_object_keys(body)
    # Any single JSON value can stand as a field of an object.
    one_value = single_object(as_field(body)) & (F.size(F.json_object_keys(as_field(body))) == 2)
    return (
        F.when(single_object(body), F.lit(None))
        .when(body.isNull() | body.rlike(r"^\s*\z"), F.lit("empty"))
        .when(one_value & keys.isNotNull() & (F.size(keys) != F.size(F.array_distinct(keys))), F.lit("repeated_name"))
        .when(one_value, F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


def assessed_objects(lake: DataFrame, keep=("object_key", "run_id", "landed_at")) -> DataFrame:
    """Every object cleaned, with ``reason`` NULL when it can be served,
    otherwise 'malformed', 'no_key' (index missing or JSON null) or 'bad_key'
    (index present but not a 32-bit integer)."""
    keep = list(keep)
    staged = with_text_record(lake, F.col("body"), keep)
    rec = F.col("_record")
    reason = (
        F.when(rec.isNull(), F.lit("malformed"))
        .when(rec["index"].isNull(), F.lit("no_key"))
        .when(int32_text(rec["index"]).isNull(), F.lit("bad_key"))
    )
    return staged.select(*keep, *text_columns(rec), reason.alias("reason"))


def conform_rejects(lake: DataFrame) -> DataFrame:
    """Objects that cannot become a served row, with the reason."""
    return assessed_objects(lake, keep=("object_key", "run_id")).where(F.col("reason").isNotNull()).select(
        "object_key", "run_id", "reason"
    )


def candidates(lake: DataFrame) -> DataFrame:
    """Servable objects: cleaned rows with a key, and their version order
    (landed_at, then object_key)."""
    return assessed_objects(lake).where(F.col("reason").isNull()).drop("reason")


def _values() -> Column:
    return F.struct(*[F.col(c) for c in VALUE_COLUMNS])


def winners(cands: DataFrame, order: Sequence[str] = ("landed_at", "object_key")) -> DataFrame:
    """One row per key: the candidate with the latest landed_at, ties to the
    greatest object_key, or the greatest by another ``order``. A partial aggregate,
    so a hot key is combined on the map side before the shuffle."""
    best = cands.groupBy(KEY).agg(F.max_by(_values(), F.struct(*order)).alias("v"))
    return best.select(KEY, *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS])


def upsert(served: DataFrame, cands: DataFrame) -> DataFrame:
    """The served table after upserting candidates: each key's winning
    candidate replaces the served row whole (NULLs included); keys without a
    candidate keep their row.

    Only the candidates are shuffled (to pick one winner per key, with
    partial aggregation absorbing hot keys), and the winners are stored, so the
    lake is read and parsed once. The served table is filtered by
    an anti join on the winners' keys: when AQE measures those keys small
    enough it broadcasts them and the served table streams through without a
    shuffle; otherwise both sides are hash-partitioned on the key.
    """
    return replace_rows(served, stored(winners(cands), "winners"))


def replace_rows(served: DataFrame, win: DataFrame) -> DataFrame:
    """The served table with the rows ``win``, one per key, in place of its own."""
    current = served.select(F.col(KEY).cast("int").alias(KEY), *VALUE_COLUMNS)
    kept = current.join(win.select(KEY), KEY, "left_anti")
    return kept.unionByName(win)


def change_log(served: DataFrame, cands: DataFrame) -> DataFrame:
    """For each key with a winning candidate: 'insert', 'update' (with the
    changed columns in served order) or 'unchanged'. One pass over the lake
    and one over the served table."""
    win = winners(cands).select(KEY, _values().alias("n"))
    cur = served.select(F.col(KEY).cast("int").alias(KEY), _values().alias("s"))
    new = F.col("s").isNull()
    diff = F.when(new, F.array().cast("array<string>")).otherwise(changed_columns("s", "n"))
    action = F.when(new, "insert").when(F.size("changed_columns") > 0, "update").otherwise("unchanged")
    joined = win.join(cur, KEY, "left").select(KEY, "s", diff.alias("changed_columns"))
    return joined.select(KEY, action.alias("action"), "changed_columns")


_KIND_COLUMNS = ("strings", "integers", "other_numbers", "booleans", "nulls", "objects_nested", "arrays")


def _kind(value: Column, body: Column, name: Column) -> Column:
    """JSON type of a top-level value. VARIANT drops trailing fraction zeros
    (``7.0`` becomes DECIMAL(1,0)) and holds very long integers as DOUBLE, so
    for these two the number text is read back (with ``from_json``, evaluated in
    that branch only) to see whether it has a '.' or an exponent."""
    t = json_type(value)
    raw = F.from_json(body, "map<string,string>")[name]
    return (
        F.when(t == "STRING", "strings")
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integers")
        .when(t.rlike(r"^(DECIMAL\([0-9]+,0\)|DOUBLE)$"), F.when(raw.rlike(r"^-?[0-9]+\z"), "integers").otherwise("other_numbers"))
        .when(t.startswith("DECIMAL") | (t == "FLOAT"), "other_numbers")
        .when(t == "BOOLEAN", "booleans")
        .when(t == "VOID", "nulls")
        .when(t.startswith("OBJECT"), "objects_nested")
        .when(t.startswith("ARRAY"), "arrays")
    )


def schema_drift(lake: DataFrame) -> DataFrame:
    """Per top-level field name of valid objects: objects holding it and the
    count per JSON type; ``in_contract`` marks the eleven contract names. Types
    are found before a body is split into its fields, so no body is copied."""
    values = F.map_entries(F.try_variant_get(json_object(F.col("body")), "$", "map<string,variant>"))
    kinds = F.transform(values, lambda e: F.struct(e["key"].alias("field"), _kind(e["value"], F.col("body"), e["key"]).alias("kind")))
    typed = lake.select(F.inline(kinds))
    counts = typed.groupBy("field").agg(
        F.count(F.lit(1)).alias("objects"),
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in _KIND_COLUMNS],
    )
    return counts.withColumn("in_contract", F.col("field").isin(*CONTRACT_FIELDS))


def run_inventory(lake: DataFrame) -> DataFrame:
    """Per landing run: objects, bytes, byte-distinct bodies, malformed
    objects, first and last landing time."""
    return lake.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum(F.octet_length("body")).cast("long").alias("bytes"),
        F.count_distinct(F.sha2(F.col("body"), 256)).alias("distinct_bodies"),
        F.count(F.when(body_problem(F.col("body")).isNotNull(), 1)).alias("malformed"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def prune_repeats(lake: DataFrame) -> DataFrame:
    """The lake without landings that only repeat what their pin had before.

    The objects of each key are taken in version order (landed_at, then object_key);
    one whose body equals that of the object just before it goes. Objects that no
    load accepts all stay. Bodies are compared by digest and only digests are
    sorted, in even blocks, so that a key with very many landings is shared by many
    tasks."""
    order = [KEY, "landed_at", "object_key"]
    digests = lake.select("object_key", "run_id", "landed_at", "body", F.sha2("body", 256).alias("digest"))
    versions = assessed_objects(digests, keep=("object_key", "landed_at", "digest")).where("reason is null").select(*order, "digest")
    ranked = with_neighbors(in_even_blocks(versions, order), [KEY], order[1:], "block", "digest", prev_name="before")
    repeats = ranked.where(F.col("before.v") == F.col("digest")).select("object_key")
    return lake.join(repeats, "object_key", "left_anti").select("object_key", "run_id", "landed_at", "body")


def duplicate_bodies(lake: DataFrame) -> DataFrame:
    """Bodies held by two or more objects: copies, distinct runs and the
    first object (least landed_at, then object_key).

    Grouping is on a SHA-256 digest of the body, so the shuffle carries 32
    bytes per object plus one body per group (``min_by`` keeps a single
    one per group in each partial aggregate)."""
    d = lake.select(F.sha2(F.col("body"), 256).alias("digest"), "body", "run_id", "landed_at", "object_key")
    return (
        d.groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("run_id").alias("runs"),
            F.min(F.struct("landed_at", "object_key")).alias("first"),
            F.any_value("body").alias("body"),
        )
        .where(F.col("copies") >= 2)
        .select("body", "copies", "runs", F.col("first.object_key").alias("first_object_key"))
    )


def preview(lake: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` valid objects by id_index (NULL last), then object_key,
    cleaned, before any dedup. A top-n: each task keeps n rows."""
    staged = with_text_record(lake, F.col("body"), ["object_key"]).where(F.col("_record").isNotNull())
    rows = staged.select("object_key", *text_columns(F.col("_record")))
    return rows.orderBy(F.col(KEY).asc_nulls_last(), F.col("object_key")).limit(n)


def filled_gaps(served: DataFrame, cands: DataFrame) -> DataFrame:
    """The served table after upserting candidates, each NULL replaced by the last
    value that the column is known to have had: the newest one among the key's
    candidates, else the one in ``served``. ``filled_columns`` names what was filled."""
    order = F.struct("landed_at", "object_key")
    known = [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(f"known_{c}") for c in VALUE_COLUMNS]
    newest = cands.groupBy(KEY).agg(F.max_by(_values(), order).alias("new"), *known)
    old = served.select(F.col(KEY).cast("int").alias(KEY), _values().alias("old"))
    now = {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")) for c in VALUE_COLUMNS}
    healed = {c: F.coalesce(now[c], f"known_{c}", f"old.{c}") for c in VALUE_COLUMNS}
    names = F.array_compact(F.array(*[F.when(now[c].isNull() & healed[c].isNotNull(), F.lit(c)) for c in VALUE_COLUMNS]))
    return newest.join(old, KEY, "full_outer").select(KEY, *[healed[c].alias(c) for c in VALUE_COLUMNS], names.alias("filled_columns"))


def restored_rows(served: DataFrame, cands: DataFrame, retracted: Column) -> DataFrame:
    """For each key whose winning candidate is ``retracted``: the row that the upsert
    gives without the retracted candidates, and where it comes from (``lake``,
    ``served``, or ``none`` if nothing is left of the key)."""
    order = F.struct("landed_at", "object_key")
    best = cands.groupBy(KEY).agg(F.max_by(retracted, order).alias("hit"), F.max_by(_values(), F.when(~retracted, order)).alias("other")).where("hit")
    old = served.select(F.col(KEY).cast("int").alias(KEY), _values().alias("old"))
    source = F.when(F.col("other").isNotNull(), "lake").when(F.col("old").isNotNull(), "served").otherwise("none")
    row = F.coalesce("other", "old")
    return best.join(old, KEY, "left").select(KEY, source.alias("restored_from"), *[row[c].alias(c) for c in VALUE_COLUMNS])
