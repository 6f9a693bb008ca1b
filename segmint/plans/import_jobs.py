"""Jobs that bring customers in from files other systems deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmint.session import table_path
from segmint.sources.tables import read_table, write_and_reload, write_table
from segmint.sources.workbooks import decode_workbooks


def import_workbooks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers of all delivered workbooks, with file, sheet and row of each.

    Files that aren't readable workbooks or lack the sheet asked for are listed, with
    the reason, in the table `workbook_problems` beside the customers.
    """
    files = read_table(spark, tables_dir, "customer_workbooks")
    # Workbooks grow about tenfold when they are read, so their work is dealt out by file.
    spread = files.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    decoded = write_and_reload(decode_workbooks(spread), table_path(spark, "workbook_rows", tables_dir))
    write_table(decoded.filter("problem IS NOT NULL").select("file_name", "sheet_name", "problem"), table_path(spark, "workbook_problems", tables_dir))
    return decoded.filter("problem IS NULL").drop("problem")
