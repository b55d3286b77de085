"""Rows that no other row of their group beats: the skyline of a table.

One row beats another if it is at least as high in every column and higher in one. Columns
are cut into ranges, which makes cells. A cell is ruled out if an occupied cell lies higher in
every column. Of the cells left, each task keeps what nothing in its own part beats. A row
that still beats another one must share a range with it in some column, so the rest meet there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscore.session import materialize

RANGES = 12


def unbeaten(points: np.ndarray) -> np.ndarray:
    """The distinct rows of ``points`` that no other row beats."""
    points = np.unique(points, axis=0)
    points = points[np.argsort(-points.sum(axis=1), kind="stable")]
    kept = points[:0]
    for at in range(0, len(points), 256):  # only rows with a higher sum can beat a row
        some = points[at:at + 256]
        some = some[~_beaten(some, kept)]
        kept = np.concatenate([kept, some[~_beaten(some, some)]])
    return kept


def _beaten(points: np.ndarray, by: np.ndarray) -> np.ndarray:
    out = np.zeros(len(points), bool)
    for at in range(0, len(by), 4096):
        some = by[None, at:at + 4096]
        out |= ((some >= points[:, None]).all(axis=2) & (some > points[:, None]).any(axis=2)).any(axis=1)
    return out


def _open_cells(cells: np.ndarray) -> np.ndarray:
    """The cells without an occupied one that lies higher in every column."""
    grid = np.zeros([RANGES + 1] * cells.shape[1], bool)
    grid[tuple(cells.T)] = True
    for axis in range(grid.ndim):  # now true where a cell at least as high is occupied
        grid = np.flip(np.logical_or.accumulate(np.flip(grid, axis), axis), axis)
    return cells[~grid[tuple(cells.T + 1)]]


def skyline(rows: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """The ``rows`` that no other row of their ``group`` beats in ``columns`` (whole numbers,
    higher is better). Equal rows don't beat each other and stay together.

    Rows with a null in one of these columns are left out."""
    columns = [*columns]
    points = materialize(rows.select(group, *columns).dropna().distinct())
    shares = [k / RANGES for k in range(1, RANGES)]
    borders = points.agg(*(F.percentile_approx(c, shares) for c in columns)).first()
    cell = [sum((F.when(F.col(c) > b, 1).otherwise(0) for b in found or []), F.lit(0)).alias(f"_{k}")
            for k, (c, found) in enumerate(zip(columns, borders))]
    names = [f"_{k}" for k in range(len(columns))]
    points = points.select("*", *cell)
    # At most RANGES cells per column, whatever the number of rows.
    used = points.select(group, *names).distinct().toPandas()
    left = [(int(name), *map(int, c)) for name, part in used.groupby(group)
            for c in _open_cells(part[names].to_numpy())]
    spark = rows.sparkSession
    cells = spark.createDataFrame(left, f"{group} int, " + ", ".join(f"{n} int" for n in names))

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            for name in np.unique(table[:, 0]).tolist():
                mine = table[table[:, 0] == name]
                found[name] = unbeaten(np.concatenate([found.get(name, mine[:0]), mine]))
        for table in found.values():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in table.T], names=[group, *columns])

    schema = ", ".join(f"{c} bigint" for c in [group, *columns])
    kept = (points.join(F.broadcast(cells), [group, *names])
            .select(*(F.col(c).cast("bigint") for c in [group, *columns])).mapInArrow(part, schema))
    kept = materialize(kept.select("*", *cell))
    ranges = F.posexplode(F.array(*names)).alias("_column", "_range")
    ours = kept.select(group, *columns, ranges).alias("a")
    theirs = kept.select(group, *columns, ranges).alias("b")
    higher = [F.col(f"b.{c}") >= F.col(f"a.{c}") for c in columns]
    beats = sum((F.col(f"b.{c}") - F.col(f"a.{c}") for c in columns), F.lit(0)) > 0
    for h in higher:
        beats &= h
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (group, "_column", "_range")]
    beaten = (ours.join(theirs, same[0] & same[1] & same[2] & beats, "left_semi")
              .select(group, *columns))
    best = kept.select(group, *columns).join(beaten, [group, *columns], "left_anti")
    return rows.join(best, [group, *columns], "left_semi")
