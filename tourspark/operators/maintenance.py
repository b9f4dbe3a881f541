"""Table maintenance: updates and deletes by key, repeatable reloads, schema evolution and backfills.

Parquet has no in-place UPDATE or DELETE, so every operator returns the new
state of the table as a DataFrame; callers persist it as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourspark.functions.columns import contains_ci
from tourspark.sources.schemas import SPECS


def typed_columns(name: str, rows: DataFrame, now) -> list[Column]:
    """Columns of table ``name`` (all but the key) typed from ``rows``, with defaults applied.

    Text input for a non-text column is trimmed and converted with ``try_cast``;
    blank text counts as NULL, so the column's default applies (a form sends ''
    for an empty field whatever the column type).
    """
    from datetime import datetime

    from pyspark.sql import types as T

    from tourspark.functions.columns import strip_ws
    from tourspark.sources.schemas import NOW_DEFAULT

    spec = SPECS[name]
    given = dict(rows.dtypes)
    cols = []
    for f in spec.schema.fields:
        if f.name == spec.key:
            continue
        if f.name in given:
            src = F.col(f.name)
            if given[f.name] == "string" and not isinstance(f.dataType, T.StringType):
                text = strip_ws(src)
                src = F.when(text != "", text).try_cast(f.dataType)
            else:
                src = src.cast(f.dataType)
        else:
            src = F.lit(None).cast(f.dataType)
        default = spec.defaults.get(f.name)
        if default == NOW_DEFAULT:
            default_col = F.lit(now if isinstance(now, datetime) else None).cast(f.dataType)
        elif default is not None:
            default_col = F.lit(default).cast(f.dataType)
        else:
            default_col = None
        cols.append((F.coalesce(src, default_col) if default_col is not None else src).alias(f.name))
    return cols


def insert_rows(table: DataFrame, name: str, rows: DataFrame, now, order: str = "seq",
                last_id: int | Column | None = None) -> DataFrame:
    """Insert ``rows`` into domain table ``name``: typed values, defaults filled, keys generated.

    New keys follow ``last_id`` (a kept high-water mark, so keys of deleted rows
    are never handed out again) or, without one, the table's current maximum,
    in ``order``.  Returns the new rows with ``order`` kept as the first column.
    """
    from tourspark.operators.ranking import seq_rank
    spec = SPECS[name]
    current = table.select(F.coalesce(F.max(spec.key), F.lit(0))).scalar()
    last = current if last_id is None else F.greatest(current, F.lit(last_id) if isinstance(last_id, int) else last_id)
    ranked = seq_rank(rows, seq=order)
    return ranked.select(order, (last + F.col("rank")).alias(spec.key), *typed_columns(name, rows, now)).select(
        order, *spec.columns)


def fill_table(name: str, rows: DataFrame, now, order: str | None = None) -> DataFrame:
    """Type raw rows for table ``name``, keeping the keys that are given and numbering the missing
    ones after the largest given key, in ``order``."""
    spec = SPECS[name]
    if spec.key in rows.columns:
        given = rows.where(F.col(spec.key).isNotNull())
        kept = given.select(F.col(spec.key).cast("long").alias(spec.key), *typed_columns(name, given, now))
        missing = rows.where(F.col(spec.key).isNull()).drop(spec.key)
    else:
        kept, missing = None, rows
    if order is None:
        if kept is None:
            raise ValueError(f"rows for {name} need either {spec.key} or an order column")
        return kept.select(*spec.columns)
    base = kept.select(spec.key) if kept is not None else missing.sparkSession.createDataFrame([], f"{spec.key} long")
    added = insert_rows(base, name, missing, now, order=order).select(*spec.columns)
    return added if kept is None else kept.select(*spec.columns).unionByName(added)


def preview(df: DataFrame, key: str, n: int = 100, text_chars: int = 60) -> DataFrame:
    """The first ``n`` rows by ``key`` as display text: NULL, '', zero and false show as a dash,
    text is cut to ``text_chars`` characters (Unicode code points)."""
    from pyspark.sql import types as T
    top = df.orderBy(key).limit(n)
    cols = [F.col(key)]
    for f in df.schema.fields:
        if f.name == key:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            blank, shown = c.isNull() | (c == ""), F.substring(c, 1, text_chars)
        elif isinstance(f.dataType, T.BooleanType):
            blank, shown = c.isNull() | ~c, c.cast("string")
        elif isinstance(f.dataType, T.NumericType):
            blank, shown = c.isNull() | (c == 0), c.cast("string")
        else:
            blank, shown = c.isNull(), c.cast("string")
        cols.append(F.when(blank, F.lit("—")).otherwise(shown).alias(f.name))
    return top.select(*cols)


def update_rows(df: DataFrame, changes: DataFrame, key: str, order: str) -> DataFrame:
    """Replace the columns a change set carries, by key; the change with the highest ``order`` wins.

    Keys that match no row do nothing.  A change may set a column to NULL.
    Adds ``changed`` (the key had a change).
    """
    cols = [c for c in changes.columns if c not in (key, order) and c in df.columns]
    last = changes.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_new"))
    joined = df.join(last, key, "left")
    out = joined.select(*[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
                          if c in cols else F.col(c) for c in df.columns],
                        F.col("_new").isNotNull().alias("changed"))
    return out


def delete_rows(df: DataFrame, keys: DataFrame, key: str, children: list[tuple[DataFrame, str]]) -> DataFrame:
    """Outcome per key to delete: deleted, or kept with reason 'referenced' when a child row points at it.

    Nothing cascades, so a referenced row stays.
    """
    targets = df.select(key).join(keys.select(key).distinct(), key, "left_semi")
    referenced = None
    for child, col in children:
        refs = child.select(F.col(col).alias(key)).join(targets, key, "left_semi").distinct()
        referenced = refs if referenced is None else referenced.unionByName(refs)
    flags = referenced.distinct().withColumn("_ref", F.lit(True))
    return (targets.join(flags, key, "left")
            .select(key, F.col("_ref").isNull().alias("deleted"),
                    F.when(F.col("_ref").isNotNull(), F.lit("referenced")).alias("reason")))


def replace_by_key(df: DataFrame, incoming: DataFrame, natural_key: list[str], id_col: str,
                   in_use: DataFrame | None = None) -> DataFrame:
    """Delete rows sharing a natural key with ``incoming``, then insert ``incoming`` with new ids.

    Rows whose id is in ``in_use`` (one column, named ``id_col``) stay, and no row is inserted beside them.

    New ids follow the current maximum in natural-key order, so running the
    reload again with the same input gives the same rows (with fresh ids).
    Adds ``replaced`` (true for the inserted rows).
    """
    from tourspark.operators.ranking import DEFAULT_WIDTH, global_position
    last = df.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    kept = df.join(incoming.select(*natural_key).distinct(), natural_key, "left_anti")
    if in_use is not None:
        held = df.join(incoming.select(*natural_key).distinct(), natural_key, "left_semi").join(in_use, id_col, "left_semi")
        kept = kept.unionByName(held)
        incoming = incoming.join(held.select(*natural_key).distinct(), natural_key, "left_anti")
    first = natural_key[0]
    bucket = F.floor(F.col(first) / F.lit(DEFAULT_WIDTH)) if dict(incoming.dtypes)[first] in ("bigint", "int") \
        else F.col(first)
    ranked = global_position(incoming, [F.col(c).asc() for c in natural_key], bucket, name="_rank")
    new = ranked.withColumn(id_col, last + F.col("_rank")).drop("_rank")
    return (kept.withColumn("replaced", F.lit(False))
            .unionByName(new.select(*df.columns).withColumn("replaced", F.lit(True))))


def evolve_table(df: DataFrame, name: str) -> DataFrame:
    """Add the spec's missing columns as typed NULLs, in the spec's order; repeating it changes nothing."""
    spec = SPECS[name]
    have = set(df.columns)
    cols = [F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
            for f in spec.schema.fields]
    extra = [F.col(c) for c in df.columns if c not in {f.name for f in spec.schema.fields}]
    return df.select(*cols, *extra)


# Translation rules, in order: (substring of the native name, English name, English destination).
# When several rules match a package, the last one wins.
TRANSLATION_RULES = [
    ("ญี่ปุ่น", "Japan Tokyo 5 Days", "Tokyo, Japan"),
    ("เกาหลี", "Korea Seoul 4 Days", "Seoul, Korea"),
    ("ยุโรป", "Europe Tour 8 Days", "Paris, France"),
    ("จีน", "China Beijing 6 Days", "Beijing, China"),
    ("สิงคโปร์", "Singapore 3 Days", "Singapore"),
    ("เชียงใหม่", "Chiang Mai North Tour", "Chiang Mai, Thailand"),
    ("ภูเก็ต", "Phuket Beach Tour", "Phuket, Thailand"),
    ("กระบี่", "Krabi Island Tour", "Krabi, Thailand"),
    ("เวียดนาม", "Vietnam Hanoi 5 Days", "Hanoi, Vietnam"),
    ("ไต้หวัน", "Taiwan Taipei 4 Days", "Taipei, Taiwan"),
]


def backfill_translations(packages: DataFrame, rules=TRANSLATION_RULES) -> DataFrame:
    """English name and destination from the last matching rule; rows matching none keep their values.

    The rules become one CASE expression checked from the last rule back, so
    the first true branch is the last matching rule: no join, no shuffle.
    """
    rule_no: Column | None = None
    for i in range(len(rules), 0, -1):
        cond = contains_ci("package_name", rules[i - 1][0])
        rule_no = F.when(cond, F.lit(i)) if rule_no is None else rule_no.when(cond, F.lit(i))
    names = F.array(*[F.lit(r[1]) for r in rules])
    dests = F.array(*[F.lit(r[2]) for r in rules])
    with_rule = packages.withColumn("rule_no", rule_no)
    return (with_rule
            .withColumn("tour_name_en", F.when(F.col("rule_no").isNotNull(), F.element_at(names, F.col("rule_no")))
                        .otherwise(F.col("tour_name_en")))
            .withColumn("destination_en", F.when(F.col("rule_no").isNotNull(), F.element_at(dests, F.col("rule_no")))
                        .otherwise(F.col("destination_en"))))


def backfill_images(packages: DataFrame, mapping: DataFrame, fallback: str) -> DataFrame:
    """Every package's image from an exact (case- and space-sensitive) name mapping, else ``fallback``.

    ``mapping`` has columns package_name and image_url, one row per name.
    """
    m = mapping.select("package_name", F.col("image_url").alias("_mapped"))
    return (packages.join(m, "package_name", "left")
            .withColumn("source", F.when(F.col("_mapped").isNotNull(), F.lit("MAP")).otherwise(F.lit("FALLBACK")))
            .withColumn("image_url", F.coalesce(F.col("_mapped"), F.lit(fallback)))
            .drop("_mapped"))


def image_mapping_by_name(named: DataFrame) -> DataFrame:
    """One mapping entry per package name: the entry of the smallest package id carrying that name."""
    return (named.groupBy("package_name")
            .agg(F.min_by("image_url", "package_id").alias("image_url")))


def reconcile_assets(packages: DataFrame, mapping: DataFrame, files: DataFrame, min_bytes: int = 0,
                     base_url: str = "") -> DataFrame:
    """Point packages at their mapped files when the file exists (and exceeds ``min_bytes``).

    ``mapping``: package_name -> file_name.  ``files``: a listing with file_name and length
    (for instance from ``spark.read.format('binaryFile')``).  Each package gets
    ``asset_status``: updated (file present), missing (mapped, file absent or too
    small) or unmapped (no mapping); ``image_url`` changes only when updated, to the file's
    address under ``base_url``.  Of several files mapped to one name the first by name counts.
    """
    present = (files.where(F.col("length") > F.lit(min_bytes)).select("file_name").distinct()
               .withColumn("_present", F.lit(True)))
    m = mapping.groupBy("package_name").agg(F.min("file_name").alias("file_name"))
    joined = packages.join(m, "package_name", "left").join(present, "file_name", "left")
    status = (F.when(F.col("file_name").isNull(), F.lit("unmapped"))
              .when(F.col("_present").isNull(), F.lit("missing")).otherwise(F.lit("updated")))
    return (joined.withColumn("asset_status", status)
            .withColumn("image_url", F.when(status == "updated", F.concat(F.lit(base_url.rstrip("/") + "/"), "file_name")).otherwise(F.col("image_url")))
            .drop("_present"))


BACKFILL_TRANSLATIONS_SQL = """
SELECT package_id,
  CASE rule_no WHEN 1 THEN 'Japan Tokyo 5 Days' WHEN 2 THEN 'Korea Seoul 4 Days' WHEN 3 THEN 'Europe Tour 8 Days'
    WHEN 4 THEN 'China Beijing 6 Days' WHEN 5 THEN 'Singapore 3 Days' WHEN 6 THEN 'Chiang Mai North Tour'
    WHEN 7 THEN 'Phuket Beach Tour' WHEN 8 THEN 'Krabi Island Tour' WHEN 9 THEN 'Vietnam Hanoi 5 Days'
    WHEN 10 THEN 'Taiwan Taipei 4 Days' ELSE tour_name_en END AS tour_name_en,
  CASE rule_no WHEN 1 THEN 'Tokyo, Japan' WHEN 2 THEN 'Seoul, Korea' WHEN 3 THEN 'Paris, France'
    WHEN 4 THEN 'Beijing, China' WHEN 5 THEN 'Singapore' WHEN 6 THEN 'Chiang Mai, Thailand'
    WHEN 7 THEN 'Phuket, Thailand' WHEN 8 THEN 'Krabi, Thailand' WHEN 9 THEN 'Hanoi, Vietnam'
    WHEN 10 THEN 'Taipei, Taiwan' ELSE destination_en END AS destination_en,
  rule_no
FROM (SELECT *, CASE
    WHEN contains(package_name, 'ไต้หวัน') THEN 10 WHEN contains(package_name, 'เวียดนาม') THEN 9
    WHEN contains(package_name, 'กระบี่') THEN 8 WHEN contains(package_name, 'ภูเก็ต') THEN 7
    WHEN contains(package_name, 'เชียงใหม่') THEN 6 WHEN contains(package_name, 'สิงคโปร์') THEN 5
    WHEN contains(package_name, 'จีน') THEN 4 WHEN contains(package_name, 'ยุโรป') THEN 3
    WHEN contains(package_name, 'เกาหลี') THEN 2 WHEN contains(package_name, 'ญี่ปุ่น') THEN 1 END AS rule_no
  FROM packages)
"""




