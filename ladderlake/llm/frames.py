"""Shared helpers: Arrow-batched columns, lineage cuts and joins whose hot keys can be split."""

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F, types as T

from ..session import new_scratch_dir


def settled(df: DataFrame) -> DataFrame:
    """`df` written once as Parquet to the shared scratch folder and read back.

    Later steps read it instead of computing it again, with only the columns they need, and a lost
    executor loses nothing.
    """
    path = new_scratch_dir(df.sparkSession, "llm")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_key_check(df: DataFrame, key: str, name: str = "key_check") -> DataFrame:
    """Adds a column that `key` determines.

    Joining on both makes Spark exchange an aggregated side once more, instead of reusing its
    partitioning, and only a join between two fresh exchanges can have a hot key split at run time.
    """
    return df.withColumn(name, F.pmod(F.hash(F.col(key)), F.lit(1 << 16)))


def map_batches(df: DataFrame, fields: list[T.StructField], build, replace: list[str] = (), rows: int = 256) -> DataFrame:
    """Adds columns that Python computes from Arrow batches of at most `rows` rows.

    `build()` runs once per task and returns a function from a record batch to one Arrow array for
    each of `fields`. Input columns named like a new one, or listed in `replace`, are left out of the
    result. Batches are short so that very long texts don't pile up in a worker's memory.
    """
    new = [f.name for f in fields]
    gone = {x.lower() for x in [*new, *replace]}
    kept = [c for c in df.columns if c.lower() not in gone]
    schema = T.StructType([f for f in df.schema.fields if f.name in kept] + list(fields))

    def run(batches):
        work = build()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + work(part), names=kept + new)

    return df.mapInArrow(run, schema)


def set_apart(df: DataFrame, used: list[str], replaced: list[str]) -> tuple[DataFrame, list]:
    """`df` with the columns `used` and all others in one, and the expressions that give its columns back.

    Whatever names an operator gives to columns of its own then can't clash with the caller's. Columns in
    `replaced` are not given back.
    """
    kept = [c for c in df.columns if c.lower() not in replaced]
    others = [c for c in kept if c.lower() not in used]
    back = [F.col("others").getField(c).alias(c) if c in others else F.col(c) for c in kept]
    return df.select(*used, *([F.struct(*others).alias("others")] if others else [])), back


def nonempty_text(column: str = "text"):
    """A text column with null read as the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` less the rows whose doc_id stands in `dropped`, with the same text if that has a `version`.

    `version` is the hash of the text, to tell rows with one id, or none, apart. What is dropped is
    settled first: Spark then knows its size, and spares `docs` a shuffle if it is little.
    """
    keys = [c for c in ("doc_id", "version") if c in dropped.columns]
    gone = settled(dropped.select(*[F.col(c).alias(f"dropped_{c}") for c in keys]).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("dropped_doc_id"))
    if "version" in keys:
        same &= F.xxhash64("text") == F.col("dropped_version")
    return docs.join(gone, same, "left_anti")


def bit_table(df: DataFrame, column: str, bits: int, least: int = 1) -> np.ndarray:
    """A table of `bits` bits (a power of two), set where at least `least` rows fall by their `column`.

    Its size is fixed, so it can be broadcast at any scale; a fuller table only lets more rows pass.
    """
    slots = df.select(F.expr(f"int({column} & {bits - 1})").alias("slot")).groupBy("slot").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, slot % 64))").alias("bits")).toArrow()
    table = np.zeros(bits // 64, dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def shared_bits(df: DataFrame, column: str, bits: int, least: int = 1):
    """A function that returns `bit_table` in any task.

    The table is broadcast compressed, since every executor keeps it on disk and most bits are unset.
    """
    held = df.sparkSession.sparkContext.broadcast(zstandard.compress(bit_table(df, column, bits, least).tobytes()))
    return lambda: np.frombuffer(zstandard.decompress(held.value), dtype=np.uint64)


def is_set(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes fall on a set bit of the table."""
    slots = hashes & np.uint64(len(table) * 64 - 1)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
