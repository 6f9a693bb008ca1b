"""Folders of CSV files whose columns differ from file to file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Widest file that can be read.
MAX_COLUMNS = 64
#: Stands for a cell without quotes and text while files are read, so that quoted empty text stays apart from it.
_NO_TEXT = "\u0000no text\u0000"


def _bind(names: list[str], max_columns: int):
    """Cells by position to the columns `names`, by the header of the file that each row comes from.

    Spark reads a file with line breaks in its cells in one go and in order, so the
    first row of a new file is its header.
    """

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, places = None, []
        for batch in batches:
            files = batch.column(0).dictionary_encode()
            codes = files.indices.to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist(), len(batch)]
            for first, end in zip(starts, starts[1:]):
                if first == end:
                    continue
                file = files.dictionary[int(codes[first])].as_py()
                if file != current:
                    header = [column[first].as_py() for column in batch.columns[1:]]
                    if header[max_columns] is not None:
                        raise ValueError(f"{file} has more than {max_columns} columns")
                    header[0] = (header[0] or "").removeprefix("\ufeff")
                    current, places = file, [header.index(name) + 1 if name in header else None for name in names]
                    first += 1
                rows = end - first
                columns = [pa.nulls(rows, pa.string()) if at is None else batch.column(at).slice(first, rows) for at in places]
                yield pa.RecordBatch.from_arrays(columns, names)

    return bind


def read_csv(spark: SparkSession, path: str, types: dict[str, str], max_columns: int = MAX_COLUMNS) -> DataFrame:
    """One table with the columns and types of `types` from all CSV files under `path`.

    Every file has a header row. Its names bind the columns, so files may order them
    differently, lack some (null) or have others (left out). Cells may hold line breaks,
    doubled quotes and white space at either end. A cell without text is null and a
    quoted empty one is empty text. A cell that doesn't fit its type is null.
    """
    positions = ", ".join(f"c{i} string" for i in range(max_columns + 1))
    cells = (
        spark.read.schema(positions)
        .options(header=False, multiLine=True, quote='"', escape='"', nullValue=_NO_TEXT, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
        .select(F.col("_metadata.file_path").alias("file"), *[f"c{i}" for i in range(max_columns + 1)])
    )
    rows = cells.mapInArrow(_bind(list(types), max_columns), ", ".join(f"`{name}` string" for name in types))
    return rows.select(*[F.col(f"`{name}`") if kind == "string" else F.col(f"`{name}`").try_cast(kind).alias(name) for name, kind in types.items()])
