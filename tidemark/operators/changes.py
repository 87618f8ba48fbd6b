"""Change data: decoding change envelopes, folding changelogs into tables, and
applying row mutations with per-row error reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import upper_trim

# --- JSON payloads matched to typed columns -------------------------------------------------

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_TYPES = _INTEGER_TYPES + ["FLOAT", "DOUBLE"]


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def conform_payload(df: DataFrame, payload: str = "payload", fields: Sequence[tuple] = (
        ("title", "string"), ("price", "decimal(10,2)"), ("category_id", "int"))) -> DataFrame:
    """Map a JSON object column onto typed columns by field name (case kept).

    Adds one column per field (null when absent, JSON null, or on error), plus
    ``missing`` (names of absent fields, in field order; all when the payload
    is null; null when it is not an object), ``error`` (``bad_payload``,
    ``wrong_type`` or null) and ``has_<field>`` presence flags.  Numbers are
    rounded half up to the target scale.  Parsed as a variant, JVM-side.
    """
    raw = F.col(payload)
    v = F.try_parse_json(raw)
    is_obj = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    bad = raw.isNotNull() & ~is_obj
    wrong = F.lit(False)
    cols = []
    for name, typ in fields:
        fv = _field(v, name)
        t = F.schema_of_variant(fv)
        jnull = F.coalesce(F.is_variant_null(fv), F.lit(False))
        val = F.try_variant_get(fv, "$", typ)
        if typ == "string":
            ok = t == "STRING"
        elif typ.startswith("decimal"):
            ok = _is_number(t) & val.isNotNull()
        else:
            ok = t.isin(*_INTEGER_TYPES) & val.isNotNull()
        bad_type = fv.isNotNull() & ~jnull & ~ok
        wrong = wrong | F.coalesce(bad_type, F.lit(False))
        cols.append((name, val, fv.isNotNull()))
    err = F.when(bad, "bad_payload").when(is_obj & wrong, "wrong_type")
    names = F.array(*[F.lit(n) for n, _, _ in cols])
    present = F.array(*[F.coalesce(p, F.lit(False)) for _, _, p in cols])
    missing = F.when(raw.isNull(), names).when(is_obj, F.filter(
        F.arrays_zip(names.alias("n"), present.alias("p")), lambda x: ~x["p"]).getField("n")).cast("array<string>")
    out = df.withColumn("error", err).withColumn("missing", missing)
    for name, val, p in cols:
        out = out.withColumn(name, F.when(F.col("error").isNull(), val)).withColumn(
            f"has_{name}", F.coalesce(p, F.lit(False)) & is_obj)
    return out


# --- Row mutations applied in order -------------------------------------------------------

OPS = ["INSERT", "UPDATE", "UPSERT", "DELETE"]


def _mutation_stream(fields: Sequence[str], keep: Sequence[str], columns: Sequence[str], dtypes: dict,
                     with_versions: bool = False):
    """Apply one partition's requests, sorted by (key, kind, seq), keeping one key's state.

    ``with_versions`` adds a row for the state after each accepted request.
    """
    import pandas as pd

    def frame(records):
        full = [{c: (None if r.get(c) is None or r.get(c) is pd.NaT or
                     (isinstance(r.get(c), float) and r.get(c) != r.get(c)) else r.get(c)) for c in columns}
                for r in records]
        pdf = pd.DataFrame(full, columns=list(columns))
        for c, kind in dtypes.items():
            if kind == "int":
                pdf[c] = pd.array(pdf[c], dtype="Int64")
            elif kind == "ts":
                pdf[c] = pd.to_datetime(pdf[c])
        return pdf

    def run(batches):
        key = None
        state = None   # dict of the stored row, or None when absent
        for pdf in batches:
            rows, rejects = [], []
            for r in pdf.to_dict("records"):
                if r["_key"] != key:
                    if state is not None:
                        rows.append(dict(state))
                    key, state = r["_key"], None
                if r["_kind"] == 0:          # the stored row before any request
                    state = {"_key": key, **{f: r[f] for f in list(fields) + list(keep)},
                             "updated_at": r["updated_at"]}
                    continue
                op, exists = r["_op"], state is not None
                full = all(r[f"has_{f}"] for f in fields)
                inserting = op == "INSERT" or (op == "UPSERT" and not exists)
                reason = r["_static"]
                if reason is None:
                    if op == "INSERT" and exists:
                        reason = "duplicate_insert"
                    elif op in ("UPDATE", "DELETE") and not exists:
                        reason = "missing_key"
                    elif inserting and not full:
                        reason = "missing_field"
                if reason is not None:
                    rejects.append({"_kind": "reject", "_seq": r["_seq"], "_key": key, "_op_raw": r["_op_raw"], "reason": reason})
                    continue
                if op == "DELETE":
                    state = None
                elif inserting:
                    state = {"_key": key, **{f: r[f] for f in fields}, **{k: None for k in keep},
                             "updated_at": r["_at"]}
                else:
                    for f in fields:
                        if r[f"has_{f}"]:
                            state[f] = r[f]
                    state["updated_at"] = r["_at"]
                if with_versions:
                    rejects.append({"_kind": "deleted" if state is None else "version", "_seq": r["_seq"], "_key": key,
                                    **(state or {}), "updated_at": r["_at"]})
            out = [{"_kind": "row", **x} for x in rows] + rejects
            if out:
                yield frame(out)
        if state is not None:
            yield frame([{"_kind": "row", **state}])
    return run


def mutation_versions(base: DataFrame, mutations: DataFrame, key: str, seq: str, at: str,
                      fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The stored row after each request that :func:`apply_mutations` accepts.

    Returns ``key``, ``seq``, ``at``, the fields and ``deleted``; the fields of a deleted row are null.
    """
    applied, _, _ = _applied_mutations(base, mutations, key, seq, at, fields, keep, with_versions=True)
    v = applied.where(F.col("_kind").isin("version", "deleted"))
    return v.select(F.col("_key").alias(key), F.col("_seq").alias(seq), F.col("updated_at").alias(at), *fields, *keep,
                    (F.col("_kind") == "deleted").alias("deleted"))


def apply_mutations(base: DataFrame, mutations: DataFrame, key: str, seq: str, at: str,
                    fields: Sequence[str], keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Apply INSERT, UPDATE, UPSERT and DELETE requests in ``seq`` order to a keyed table.

    ``mutations`` carries ``op`` (any spelling), conformed field columns with
    ``has_<field>`` flags and ``error`` (see :func:`conform_payload`).  A request
    is rejected by the first failing check: null_key, bad_op, bad_payload,
    wrong_type, duplicate_insert, missing_key, missing_field; the state-dependent
    checks see the table as changed by earlier accepted requests.  ``keep`` are
    base columns that mutations never set (they become null on insert).

    The request-only checks run vectorized in the JVM.  Requests, with the
    stored row of their key, are then hash-partitioned by key, sorted by
    request order within each partition and streamed through a small state
    machine (a secondary sort with ``mapInPandas``), which holds one key's
    row at a time however many requests the key has.  Keys without requests
    never leave the JVM.  Returns ``(table, rejected)``; the table carries
    ``updated_at`` from ``at``.
    """
    applied, touched, null_keys = _applied_mutations(base, mutations, key, seq, at, fields, keep)
    value_cols = list(fields) + list(keep)
    changed = applied.where(F.col("_kind") == "row").select(F.col("_key").alias(key), *value_cols, "updated_at")
    untouched = base.join(touched, base[key] == touched["_key"], "left_anti").select(key, *value_cols, "updated_at")
    rejected = applied.where(F.col("_kind") == "reject").select(
        F.col("_seq").alias(seq), F.col("_key").alias(key), F.col("_op_raw").alias("op"), "reason")
    return changed.unionByName(untouched), rejected.unionByName(null_keys)


def _applied_mutations(base: DataFrame, mutations: DataFrame, key: str, seq: str, at: str, fields: Sequence[str],
                       keep: Sequence[str], with_versions: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the state machine gives for all requests, the keys it saw, and the requests without a key."""
    from tidemark.session import ship_package, written
    spark = base.sparkSession
    opn = upper_trim("op")
    m = mutations.withColumn("_op", opn)
    static = (F.when(F.col(key).isNull(), "null_key")
               .when(~F.coalesce(F.col("_op").isin(*OPS), F.lit(False)), "bad_op")
               .when(F.col("error") == "bad_payload", "bad_payload")
               .when(F.col("payload").isNull() & (F.col("_op") != "DELETE"), "bad_payload")
               .when(F.col("error") == "wrong_type", "wrong_type"))
    m = m.withColumn("_static", static)
    null_keys = m.where(F.col(key).isNull()).select(seq, key, "op", F.lit("null_key").alias("reason"))
    mm = m.where(F.col(key).isNotNull())
    value_cols = list(fields) + list(keep)
    types = {f.name: f.dataType for f in base.schema.fields}
    reqs = mm.select(F.col(key).alias("_key"), F.lit(1).alias("_kind"), F.col(seq).alias("_seq"), "_op",
                     F.col("op").alias("_op_raw"), "_static", F.col(at).alias("_at"),
                     *[F.col(f).cast(types[f]).alias(f) for f in fields],
                     *[F.lit(None).cast(types[k]).alias(k) for k in keep],
                     *[F.col(f"has_{f}") for f in fields], F.lit(None).cast(types["updated_at"]).alias("updated_at"))
    touched = reqs.select("_key").distinct()
    stored = base.join(touched, base[key] == touched["_key"], "left_semi")
    stored_rows = stored.select(F.col(key).alias("_key"), F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("_seq"),
                                F.lit(None).cast("string").alias("_op"), F.lit(None).cast("string").alias("_op_raw"),
                                F.lit(None).cast("string").alias("_static"), F.lit(None).cast(types["updated_at"]).alias("_at"),
                                *[F.col(c) for c in value_cols], *[F.lit(False).alias(f"has_{f}") for f in fields],
                                F.col("updated_at"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stream = (reqs.unionByName(stored_rows).repartition(n, "_key")
                  .sortWithinPartitions("_key", "_kind", "_seq"))
    out_schema = T.StructType([T.StructField("_kind", T.StringType()), T.StructField("_key", base.schema[key].dataType),
                               *[T.StructField(c, types[c]) for c in value_cols],
                               T.StructField("updated_at", types["updated_at"]),
                               T.StructField("_seq", T.LongType()), T.StructField("_op_raw", T.StringType()),
                               T.StructField("reason", T.StringType())])
    ship_package(spark)
    kinds = {f.name: ("int" if isinstance(f.dataType, (T.IntegerType, T.LongType)) else
                      "ts" if isinstance(f.dataType, T.TimestampType) else None) for f in out_schema.fields}
    applied = stream.mapInPandas(_mutation_stream(fields, keep, out_schema.fieldNames(),
                                                  {k: v for k, v in kinds.items() if v}, with_versions), out_schema)
    applied = written(applied, "applied_mutations")  # the table and the rejects come from one pass
    return applied, touched, null_keys


# --- Change envelopes ------------------------------------------------------------------------

def envelope_schema(image: T.StructType) -> T.StructType:
    """A change envelope with before and after images, op, ts_ms and source position."""
    source = T.StructType([T.StructField("snapshot", T.StringType()), T.StructField("file", T.StringType()),
                           T.StructField("pos", T.LongType())])
    return T.StructType([T.StructField("before", image), T.StructField("after", image),
                         T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()),
                         T.StructField("source", source)])


def decode_changes(messages: DataFrame, value: str, image: T.StructType,
                   position: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Decode change envelopes into change rows tagged +I, -U, +U or -D.

    Snapshot reads and creates give +I from ``after``; updates give -U from
    ``before`` and +U from ``after``; deletes give -D from ``before``.
    Tombstones (null values) give nothing.  Returns ``(changes, malformed)``:
    malformed messages (not an object, unknown op, or a missing image) keep
    their position for quarantine.
    """
    msgs = messages.where(F.col(value).isNotNull())
    e = msgs.withColumn("_e", F.from_json(F.col(value), envelope_schema(image), {"mode": "PERMISSIVE"}))
    op = F.col("_e.op")
    has_b, has_a = F.col("_e.before").isNotNull(), F.col("_e.after").isNotNull()
    ok = F.coalesce(((op.isin("r", "c") & has_a) | ((op == "u") & has_a & has_b) | ((op == "d") & has_b)),
                    F.lit(False))
    good, bad = e.where(ok), e.where(~ok)
    img = lambda side: F.struct(*[F.col(f"_e.{side}.{f.name}").alias(f.name) for f in image.fields])
    rows = F.when(op.isin("r", "c"), F.array(F.struct(F.lit(0).alias("change_no"), F.lit("+I").alias("op"),
                                                      img("after").alias("img")))) \
            .when(op == "u", F.array(F.struct(F.lit(0).alias("change_no"), F.lit("-U").alias("op"), img("before").alias("img")),
                                     F.struct(F.lit(1).alias("change_no"), F.lit("+U").alias("op"), img("after").alias("img")))) \
            .otherwise(F.array(F.struct(F.lit(0).alias("change_no"), F.lit("-D").alias("op"), img("before").alias("img"))))
    changes = good.select(*position, F.col("_e.ts_ms").alias("event_ms"), (op == "r").alias("snapshot"),
                          F.inline(rows))
    changes = changes.select(*position, "change_no", "op", *[F.col(f"img.{f.name}").alias(f.name) for f in image.fields],
                             "event_ms", "snapshot")
    return changes, bad.select(*position, F.col(value))


def aggregate_changelog(df: DataFrame, key: Sequence[str], order: Sequence, value: str, chunk=None,
                        total_type: str = "decimal(22,2)") -> DataFrame:
    """A running sum per key emitted as a retract changelog: ``+I`` for the first
    value, then ``-U`` with the old and ``+U`` with the new total for each row.

    Returns ``key, <row position columns>, op, total``; totals come from the
    chunked running sum, so a busy key is spread over its chunks.
    """
    from tidemark.operators.sequence import with_running
    r = with_running(df, key, order, [("_total", "sum", value), ("_n", "count", None)], chunk=chunk)
    total = F.col("_total").cast(total_type)
    prev = (F.col("_total") - F.col(value)).cast(total_type)
    changes = F.when(F.col("_n") == 1, F.array(F.struct(F.lit("+I").alias("op"), total.alias("total")))).otherwise(
        F.array(F.struct(F.lit("-U").alias("op"), prev.alias("total")),
                F.struct(F.lit("+U").alias("op"), total.alias("total"))))
    return r.select(*df.columns, F.inline(changes))


def changelog_to_table(changes: DataFrame, key: Sequence[str], order: Sequence[str],
                       cols: Sequence[str]) -> DataFrame:
    """Fold an upsert changelog into the current table: -U rows are ignored, the
    latest change per key wins, and a winning -D removes the key.

    A max-by aggregate per key: partial on the map side, one shuffle."""
    c = changes.where(F.col("op") != "-U")
    g = c.groupBy(*key).agg(F.max_by(F.struct("op", *cols, *order), F.struct(*order)).alias("_last"))
    return g.where(F.col("_last.op") != "-D").select(*key, *[F.col(f"_last.{c_}").alias(c_)
                                                             for c_ in list(cols) + list(order)])
