"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.session import run_dir

# The six ASCII white-space characters that separate words.
BLANK = r"\x20\x09-\x0D"


def in_few_files(df: DataFrame) -> DataFrame:
    """``df`` in partitions of the advised size, for narrow results of wide inputs.

    Otherwise each input split, read for its texts, leaves a tiny file.
    """
    return df.hint("rebalance")


def stored(df: DataFrame, purpose: str, narrow: bool = True) -> DataFrame:
    """``df`` written once below the cluster's shared folder and read back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its running tasks. Say ``narrow=False`` for whole texts,
    which should not be shuffled just to merge files.
    """
    path = run_dir(df.sparkSession, purpose)
    (in_few_files(df) if narrow else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_computed(df: DataFrame, inputs: Sequence[str], added: str, prepare: Callable[[], Callable]) -> DataFrame:
    """``df`` plus columns that Python computes from whole batches of rows.

    ``prepare`` runs once a task. What it returns takes one list for each of
    ``inputs`` and returns one list for each column of ``added``, a schema string.
    The other columns pass through untouched; one with the name of an added column
    is replaced.
    """
    new = StructType.fromDDL(added)
    df = df.drop(*new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            columns = compute(*[batch.column(c).to_pylist() for c in inputs])
            arrays = [pa.array(c, type=to_arrow_type(f.dataType)) for c, f in zip(columns, new.fields, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*batch.schema.names, *new.names])

    return df.mapInArrow(run, StructType([*df.schema.fields, *new.fields]))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows``, ``total`` in number, each with the row of ``groups`` that has its ``keys``.

    ``n`` is the size of a group. The largest groups, each with more than a thousandth of all rows, are
    broadcast, so that no task gathers the rows of one group.
    """
    large = F.broadcast(groups.where(F.col("n") > total / 1000))
    rest = rows.join(large.select(*keys), keys, "left_anti").join(groups, keys)
    return rows.join(large, keys).unionByName(rest)


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key() -> Column:
    """A hash of id and text that tells apart rows which share one of them, or lack an id."""
    return F.xxhash64(F.col("doc_id").cast("long"), whole_text())


def word_count(text: Column) -> Column:
    """Number of words, without building an array of them."""
    marks = F.regexp_replace(text, f"[^{BLANK}]++", "x")
    return F.char_length(F.translate(marks, " \t\n\x0b\x0c\r", "")).cast("long")
