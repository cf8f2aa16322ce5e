"""Join helpers that keep the plan safe when inputs grow or skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _spread(col: str, dtype: T.DataType, salt: Column) -> Column:
    """``col``, or where it is NULL a per-row value of the same type."""
    if isinstance(dtype, T.LongType):
        filler = salt
    elif isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        filler = F.pmod(salt, F.lit(2_147_483_647)).cast(dtype)
    elif isinstance(dtype, T.StringType):
        filler = F.concat(F.lit("\u0000"), salt.cast("string"))
    else:
        filler = salt.cast(dtype)
    return F.coalesce(F.col(col), filler)


def left_join(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]], *,
              hot: tuple[Column, Column] | None = None, buckets: int = 64) -> DataFrame:
    """Left outer equi-join on ``left_col == right_col`` pairs, spreading NULL and hot keys.

    A NULL key never matches, but every row holding one would hash to the same
    shuffle partition (lines without invoice, text lines without a number, lines
    without lot movements) and make one task do a large share of the work. Here a
    NULL key is replaced by a hash of the row for partitioning only, and the
    join condition also requires the original key to be set, so such rows are
    spread evenly and still come out unmatched. Nothing is computed twice.

    ``hot`` names a key value known to be shared by many left rows, as a pair of
    conditions (left rows holding it, right rows holding it). Those left rows are
    salted over ``buckets`` and the right rows holding the value are copied into
    every bucket, so the hot key is spread too and still matches exactly.
    Column names of the two sides must be distinct.
    """
    types = {f.name: f.dataType for f in left.schema.fields}
    # Ids, numbers and dates tell rows apart well enough; long texts are dear to hash.
    short = [c for c, dtype in types.items() if not isinstance(dtype, (T.StringType, T.ArrayType))]
    salt = F.xxhash64(*(short or left.columns))
    cond = F.lit(True)
    for lcol, rcol in pairs:
        cond = cond & (_spread(lcol, types[lcol], salt) == F.col(rcol)) & F.col(lcol).isNotNull()
    if hot is None:
        return left.join(right, cond, "left")
    hot_left, hot_right = hot
    left = left.withColumn("_bucket", F.when(hot_left, F.pmod(salt, F.lit(buckets))).otherwise(F.lit(0)))
    right = right.withColumn(
        "_r_bucket",
        F.explode(F.when(hot_right, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    )
    return left.join(right, cond & (F.col("_bucket") == F.col("_r_bucket")), "left").drop("_bucket", "_r_bucket")


def spread_join(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]], *, part_rows: int = 1000,
                counted: DataFrame | None = None, listed: str | None = None) -> DataFrame:
    """Inner equi-join on ``left_col == right_col`` pairs that spreads crowded keys.

    Where m rows on the left and n on the right share a key, one task would make m x n
    rows. Keys on more than ``part_rows`` right rows are therefore found first. The rows
    that hold one are dealt into parts on both sides, every left part meets every right
    part, and each meeting is a key of its own. All pairs come out, once each.

    At most 10,000 keys, the most frequent, are treated so; any other is on fewer than one
    in 10,000 of the right rows. Column names of the two sides must be distinct.

    ``counted`` may name cheaper rows than ``right`` to find the crowded keys in; it must hold
    the right keys of all its rows.

    With ``listed``, a left row does not come out once for each match but with a list of them in a
    column of that name: one list, or for a crowded key one for each right part.
    """
    left_keys, right_keys = [p[0] for p in pairs], [p[1] for p in pairs]
    crowded = (
        (right if counted is None else counted).dropna(subset=right_keys).groupBy(*right_keys).agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > part_rows).orderBy(F.desc("_rows")).limit(10_000)
        .select(*(F.col(c).alias(f"_key_{c}") for c in right_keys), F.ceil(F.col("_rows") / part_rows).cast("int").alias("_parts"))
    )

    def dealt(side: DataFrame, keys: list[str], own: str, other: str) -> DataFrame:
        # The order of a gathered list may change when a lost task runs again.
        salt = F.xxhash64(*(f.name for f in side.schema.fields if not isinstance(f.dataType, T.ArrayType)))
        is_crowded = F.lit(True)
        for key, right_key in zip(keys, right_keys):
            is_crowded = is_crowded & (F.col(key) == F.col(f"_key_{right_key}"))
        parts = F.coalesce("_parts", F.lit(1))
        return side.join(F.broadcast(crowded), is_crowded, "left").select(
            *side.columns, F.pmod(salt, parts).cast("int").alias(own), F.explode(F.sequence(F.lit(0), parts - 1)).alias(other))

    one = dealt(left, left_keys, "_left_part", "_right_part")
    other = dealt(right, right_keys, "_r_right_part", "_r_left_part")
    if listed is not None:
        other = other.groupBy("_r_left_part", "_r_right_part", *right_keys).agg(
            F.collect_list(F.struct(*(c for c in right.columns if c not in right_keys))).alias(listed))
    meets = (F.col("_left_part") == F.col("_r_left_part")) & (F.col("_right_part") == F.col("_r_right_part"))
    for left_key, right_key in pairs:
        meets = meets & (F.col(left_key) == F.col(right_key))
    return one.join(other, meets, "inner").drop("_left_part", "_right_part", "_r_left_part", "_r_right_part")
