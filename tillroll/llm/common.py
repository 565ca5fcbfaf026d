"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.scratch import new_run_folder

#: ASCII white space, the only characters that separate words.
SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back, so
    that later steps neither recompute it nor depend on an executor that
    may be lost."""
    path = f"{new_run_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_lookup(rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left",
                most_rows: int = 50_000, most_bytes: int = 32 << 20) -> DataFrame:
    """Join ``rows`` with a staged summary ``table``.

    A table of at most ``most_rows`` rows and ``most_bytes`` (as JSON) is
    broadcast, which spares hot keys a shuffle; a larger one is joined by shuffle, where adaptive execution
    splits skewed partitions.
    """
    n, size = table.limit(most_rows + 1).agg(
        F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct(*table.columns))).cast("long"))).first()
    small = n <= most_rows and (size or 0) <= most_bytes
    return rows.join(F.broadcast(table) if small else table, on, how)


def set_aside(rows: DataFrame) -> DataFrame:
    """``rows`` with each column renamed to ``own_`` and its name, so that none
    clashes with those an operator adds (which never start like that)."""
    return rows.select(*[rows[c].alias(f"own_{c}") for c in rows.columns])


def own_columns(names: Iterable[str]) -> list[Column]:
    """The columns ``names`` of rows that were set aside, under those names."""
    return [F.col(f"own_{c}").alias(c) for c in names]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often
    the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most_bytes`` of text (or as
    many elements of a list), so that memory follows the longest text and not
    the number of rows."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        sizes = pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // most_bytes
        bounds = run_bounds(part)
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield batch.slice(start, stop - start)


def key_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` into tables that hold only whole
    runs of equal keys.  At most one run and one batch are held at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[-1].as_py() for k in keys]
        same = np.ones(batch.num_rows, bool)
        for k, v in zip(keys, last):
            same &= batch.column(k).to_numpy(zero_copy_only=False) == v
        start = int(np.argmax(same))
        if start or (held and [held[-1].column(k)[-1].as_py() for k in keys] != last):
            table = pa.Table.from_batches([*held, batch.slice(0, start)])
            if table.num_rows:
                yield table
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Start offsets of the runs of equal values, and the end of the last."""
    n = len(columns[0])
    new = np.ones(n, bool)
    if n:
        new[1:] = False
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
    return np.append(np.flatnonzero(new), n)
