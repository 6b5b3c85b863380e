"""A keyed table of last writes: upserts, lookups and as-of lookups.

SET commands become one row per key holding the write with the largest
command number; keys compare byte for byte.  The table is an aggregation
(``max_by`` has a map-side partial step, so a hot key never gathers its
writes in one task) and merging new writes into it is the same
aggregation over the union, so replaying writes changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Span of command numbers per window partition in as-of lookups: at most
# this many commands of one key are ever ordered in one task.
AS_OF_BUCKET_SPAN = 1 << 20


def kv_upsert(writes: DataFrame, key: str = "key", value: str = "value",
              seq: str = "write_seq") -> DataFrame:
    """One row per key with a non-null write: its last ``value`` and ``seq``.

    Writes with a null value are ignored; an empty string is a value.
    """
    return (writes.where(F.col(value).isNotNull())
            .groupBy(key).agg(F.max_by(value, seq).alias(value), F.max(seq).alias(seq)))


def kv_merge(current: DataFrame, updates: DataFrame, key: str = "key",
             value: str = "value", seq: str = "write_seq") -> DataFrame:
    """Merge new writes into a key table; equal to one upsert over all writes."""
    cols = [key, value, seq]
    return kv_upsert(current.select(*cols).unionByName(updates.select(*cols)), key, value, seq)


def kv_lookup(reads: DataFrame, table: DataFrame, key: str = "key",
              value: str = "value") -> DataFrame:
    """Each read with the table's value for its key (null when absent).

    A null key matches nothing.  Spark picks a broadcast or shuffle join
    from the table's size; a hot key on the read side is split by adaptive
    skew-join handling, since the table holds one row per key.
    """
    return reads.join(table.select(key, value), key, "left")


def kv_as_of_lookup(writes: DataFrame, reads: DataFrame, key: str = "key",
                    value: str = "value", write_seq: str = "write_seq",
                    read_seq: str = "read_seq",
                    bucket_span: int = AS_OF_BUCKET_SPAN) -> DataFrame:
    """Answer each read with the value current at its command number.

    A read gets the value of the write to the same key with the largest
    ``write_seq`` below its ``read_seq``; ``found`` is false when there is
    none or the key is null.  Writes with a null value are ignored.

    Commands are ordered per key inside buckets of ``bucket_span`` command
    numbers, so one task never orders more than one bucket even for a key
    that holds a large share of all commands.  A read with no earlier write
    in its own bucket takes the key's last write from earlier buckets, from
    a small per-bucket summary.
    """
    w = (writes.where(F.col(value).isNotNull()).dropDuplicates([write_seq])
         .select(F.col(key).alias("_k"), F.col(write_seq).alias("_seq"),
                 F.col(value).alias("_v"), F.lit(None).cast("bigint").alias("_read")))
    r = reads.select(F.col(key).alias("_k"), F.col(read_seq).alias("_seq"),
                     F.lit(None).cast(w.schema["_v"].dataType).alias("_v"),
                     F.col(read_seq).alias("_read"))
    events = w.unionByName(r).withColumn("_bucket", F.floor(F.col("_seq") / bucket_span))
    write_entry = F.when(F.col("_read").isNull(), F.struct(F.col("_seq").alias("s"),
                                                          F.col("_v").alias("v")))
    upto = Window.partitionBy("_k", "_bucket").orderBy("_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    in_bucket = (events.withColumn("_last", F.last(write_entry, ignorenulls=True).over(upto))
                 .where(F.col("_read").isNotNull()))
    summary = events.groupBy("_k", "_bucket").agg(
        F.max_by(write_entry, F.when(F.col("_read").isNull(), F.col("_seq"))).alias("_bl"))
    before = Window.partitionBy("_k").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.withColumn("_carry", F.last("_bl", ignorenulls=True).over(before)).select(
        "_k", "_bucket", "_carry")
    answered = in_bucket.join(carry, ["_k", "_bucket"], "left").withColumn(
        "_hit", F.when(F.col("_k").isNotNull(), F.coalesce("_last", "_carry")))
    return answered.select(F.col("_read").alias(read_seq), F.col("_k").alias(key),
                           F.col("_hit.v").alias(value),
                           F.col("_hit").isNotNull().alias("found"))


def kv_history(writes: DataFrame, key: str = "key", value: str = "value",
               seq: str = "write_seq", bucket_span: int = AS_OF_BUCKET_SPAN) -> DataFrame:
    """One row per key and period in which it held one value: ``key, value, from_seq, to_seq``.

    ``from_seq`` is the write that began the period and ``to_seq`` the one that
    ended it by setting another value, null if the value still holds.  Writes
    with a null value are ignored, and so are those that repeat the value their
    key holds.

    As in :func:`kv_as_of_lookup`, writes are ordered per key inside buckets of
    ``bucket_span`` command numbers.  A run of equal values may go on over many
    buckets: what a key held at the end of the bucket before decides whether a
    bucket's first write begins a period, and a period that outlasts its bucket
    ends with the first one that begins in a later bucket.
    """
    w = (writes.where(F.col(value).isNotNull()).dropDuplicates([seq])
         .select(F.col(key).alias("_k"), F.floor(F.col(seq) / bucket_span).alias("_bucket"),
                 F.col(seq).alias("_seq"), F.col(value).alias("_v")))
    inside = Window.partitionBy("_k", "_bucket").orderBy("_seq")
    buckets = Window.partitionBy("_k").orderBy("_bucket")
    held = (w.groupBy("_k", "_bucket").agg(F.max_by("_v", "_seq").alias("_end"))
            .select("_k", "_bucket", F.lag("_end").over(buckets).alias("_held")))
    begun = (w.withColumn("_before", F.lag("_v").over(inside)).join(held, ["_k", "_bucket"])
             .where(~F.coalesce("_before", "_held").eqNullSafe(F.col("_v"))))
    later = (begun.groupBy("_k", "_bucket").agg(F.min("_seq").alias("_first"))
             .select("_k", "_bucket", F.lead("_first").over(buckets).alias("_later")))
    return begun.withColumn("_next", F.lead("_seq").over(inside)).join(later, ["_k", "_bucket"]).select(
        F.col("_k").alias(key), F.col("_v").alias(value), F.col("_seq").alias("from_seq"),
        F.coalesce("_next", "_later").alias("to_seq"))
