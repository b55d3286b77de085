"""Column profiles of raw text tables.

The kind of a column comes from its first non-empty value in a given order:
'int' for a 32-bit integer, else 'double' for a decimal number, else 'text';
'empty' when it has no non-empty value. One global aggregation finds the kinds.
Number columns then need a range only, which never leaves the tasks as values;
distinct values are shuffled for text columns alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockscore.functions.text import DECIMAL_PATTERN, present, read_double, read_int

SAMPLE_SIZE = 10


def _kind(v) -> Column:
    return (F.when(read_int(v).isNotNull(), F.lit("int"))
            .when(v.rlike(DECIMAL_PATTERN) & read_double(v).isNotNull(), F.lit("double"))
            .otherwise(F.lit("text")))


def _unpivot(df: DataFrame, values: dict[str, Column], kind: str) -> DataFrame:
    """``column_name, value``: one row per row of ``df`` and entry of ``values``."""
    pairs = F.array(*[F.struct(F.lit(name), value) for name, value in values.items()])
    return (df.select(F.explode(pairs.cast(f"array<struct<column_name: string, value: {kind}>>"))
                      .alias("kv")).select("kv.*"))


def profile_columns(df: DataFrame, table_name: str, order: list[str],
                    sample: int = SAMPLE_SIZE) -> DataFrame:
    """One row per text column of ``df``.

    ``order`` names the columns that fix which value is first (the value
    itself breaks remaining ties). Values are untrimmed and NULL counts as
    empty. Columns: table_name, column_name, kind, min, max, max_length,
    n_distinct, values (all distinct values ascending if fewer than
    ``sample``, else ``sample`` of them)."""
    names = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    position = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    firsts = df.agg(*[F.min(F.when(present(c), F.struct(*position, F.col(c).alias("v"))))
                      .alias(f"c{i}") for i, c in enumerate(names)])
    first = [F.col(f"c{i}.v") for i in range(len(names))]
    kinds = dict(zip(names, firsts.select(*[
        F.when(v.isNull(), "empty").otherwise(_kind(v)) for v in first]).first()))

    read = {"int": read_int, "double": read_double}
    numbers = (_unpivot(df, {c: read[k](c).cast("double") for c, k in kinds.items() if k in read},
                        "double")
               .groupBy("column_name").agg(F.min("value").alias("min"), F.max("value").alias("max")))
    texts = _unpivot(df, {c: F.coalesce(c, F.lit("")) for c, k in kinds.items() if k == "text"},
                     "string").distinct()
    sizes = texts.groupBy("column_name").agg(F.max(F.length("value")).alias("max_length"),
                                             F.count(F.lit(1)).alias("n_distinct"))
    # Spark applies the limit per task before the shuffle, so a column with many distinct
    # values is never gathered in one place.
    w = Window.partitionBy("column_name").orderBy("value")
    samples = (texts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= sample)
               .groupBy("column_name")
               .agg(F.sort_array(F.collect_list("value")).alias("values")))
    columns = df.sparkSession.createDataFrame(list(kinds.items()), "column_name string, kind string")
    return (columns.join(numbers, "column_name", "left").join(sizes, "column_name", "left")
            .join(samples, "column_name", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name", "kind", "min", "max",
                    "max_length", "n_distinct", "values"))
