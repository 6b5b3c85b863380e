"""Bounded iteration: fixed-count bulk rounds and feedback passes.

Spark plans are acyclic, so a loop is unrolled a bounded number of times.
A step is a column expression applied to every record.  Up to 100 rounds
are composed into one projection; longer runs go on in a driver loop that
cuts the lineage by writing the state to the shared work folder between
groups of rounds.  Feedback passes and round traces are independent per
record, so each record's passes are computed in one projection and
exploded into rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import materialize, new_work_dir

ColumnStep = Callable[[Column, int], Column]


def superstep_map(df: DataFrame, round_no: int, value_col: str = "value") -> DataFrame:
    """One bulk round: add the 1-based round number, in 64-bit arithmetic."""
    return df.withColumn(value_col, add_round(F.col(value_col), round_no))


def add_round(value: Column, round_no: int) -> Column:
    """The bulk step as a column expression: ``value + round_no`` (BIGINT)."""
    return value.cast("bigint") + F.lit(round_no).cast("bigint")


def bulk_iterate(df: DataFrame, rounds: int, step: ColumnStep,
                 value_col: str = "value", fuse: int = 100,
                 work_dir: str | None = None) -> DataFrame:
    """Apply ``step(value, i)`` for rounds ``i = 1..rounds``; keep the last state.

    Up to ``fuse`` rounds are composed into one projection, which the
    optimizer simplifies (additions of constants fold into one).  Between
    fused groups the state is written to the work folder and read back, so
    neither the plan nor the lineage grows with the number of rounds.
    ``rounds = 0`` returns the input unchanged.
    """
    if rounds < 0:
        raise ValueError("rounds must be >= 0")
    spark = df.sparkSession
    work = None
    state = df.withColumn(value_col, F.col(value_col).cast("bigint"))
    done = 0
    while done < rounds:
        upto = min(rounds, done + fuse)
        value = F.col(value_col)
        for i in range(done + 1, upto + 1):
            value = step(value, i)
        state = state.withColumn(value_col, value)
        done = upto
        if done < rounds:
            work = work or work_dir or new_work_dir(spark, "bulk-iterate")
            state = materialize(state, f"{work}/round={done}")
    return state


def superstep_trace(df: DataFrame, rounds: int, step: ColumnStep,
                    value_col: str = "value", round_col: str = "round_no") -> DataFrame:
    """Every round's state: one row per record and round ``1..rounds``.

    Round ``r``'s value is ``step`` folded over ``1..r`` starting from the
    record's value; rounds are independent per record, so no round waits
    for another and nothing is shuffled.
    """
    if rounds <= 0:
        return df.withColumn(round_col, F.lit(None).cast("int")).limit(0)
    base = F.col(value_col).cast("bigint")
    states = [F.struct(F.lit(1).alias("r"), step(base, 1).alias("v"))]
    value = step(base, 1)
    for i in range(2, rounds + 1):
        value = step(value, i)
        states.append(F.struct(F.lit(i).alias("r"), value.alias("v")))
    exploded = df.withColumn("_state", F.explode(F.array(*states)))
    return (exploded.withColumn(round_col, F.col("_state.r").cast("int"))
            .withColumn(value_col, F.col("_state.v")).drop("_state"))


def feedback_iterate(df: DataFrame, max_passes: int,
                     step: Callable[[Column], Column] = lambda v: v + 2,
                     keep: Callable[[Column], Column] | None = None,
                     value_col: str = "value", pass_col: str = "pass_no") -> DataFrame:
    """Feed each mapped value back into the step, emitting every pass.

    Pass ``k`` emits ``step`` applied ``k`` times to the seed (the seed
    itself is not emitted).  Without ``keep`` every record emits passes
    ``1..max_passes``.  With ``keep``, a record is fed back after pass
    ``k`` only while ``keep(output)`` holds: the first output that fails it
    is still emitted and nothing after it.  ``max_passes`` is required;
    0 emits nothing.
    """
    if max_passes < 0:
        raise ValueError("max_passes must be >= 0")
    if max_passes == 0:
        return df.withColumn(pass_col, F.lit(None).cast("int")).limit(0)
    value = F.col(value_col).cast("bigint")
    outputs = []
    for _ in range(max_passes):
        value = step(value)
        outputs.append(value)
    passes = F.array(*outputs)
    if keep is None:
        emitted = passes
    else:
        stop_at = F.array_position(F.transform(passes, lambda v: keep(v)), False)
        emitted = F.when(stop_at == 0, passes).otherwise(F.slice(passes, 1, stop_at.cast("int")))
    out = df.select(*[c for c in df.columns if c != value_col],
                    F.posexplode(emitted).alias("_pos", value_col))
    out = out.withColumn(pass_col, (F.col("_pos") + 1).cast("int")).drop("_pos")
    cols = [c for c in df.columns if c != value_col]
    return out.select(*cols, pass_col, value_col)
