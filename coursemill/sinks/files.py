"""Publishing named text files (JSON arrays, repaired CSV) from DataFrames.

Spark writes folders of part files; published outputs here are single files
with fixed names (``terms.json``, ``catalog_<term>.json``, ``<term>.csv``).
The lines of all files are dealt to tasks by ranges of their order, so a
large file is sorted and written by many tasks.  Its finished parts are then
joined in order: by the file system itself where it can (HDFS), else by
copying them in small pieces.  Each whole file is moved to its final name
with an atomic rename that replaces a previous copy.  A stopped run leaves at
most its own staging folder behind and never a partial published file; a
rerun publishes complete copies.  Only the staging folder created by the run
is removed afterwards.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop(spark: SparkSession):
    jvm = spark._jvm
    return jvm, spark._jsc.hadoopConfiguration()


def _path(spark: SparkSession, path: str):
    jvm, _ = _hadoop(spark)
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    _, conf = _hadoop(spark)
    return _path(spark, path).getFileSystem(conf)


def make_dirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` atomically, replacing an existing ``dst``."""
    jvm, conf = _hadoop(spark)
    src_p, dst_p = _path(spark, src), _path(spark, dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_p.toUri(), conf)
    rename_option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    context.rename(src_p, dst_p, options)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created (never a caller's path)."""
    _fs(spark, path).delete(_path(spark, path), True)


def _partition_folders(spark: SparkSession, folder: str):
    """Value and path of every partition folder (``name=value``) in a folder."""
    for status in _fs(spark, folder).listStatus(_path(spark, folder)):
        key, _, value = status.getPath().getName().partition("=")
        if status.isDirectory() and key and value:
            yield unquote(value), status.getPath()


def remove_empty_partitions(spark: SparkSession, folder: str, values: list[str]) -> None:
    """Remove the partition folders of ``values`` that hold no files; others are left as they are."""
    fs = _fs(spark, folder)
    for value, path in _partition_folders(spark, folder):
        if value in values and not fs.listStatus(path):
            fs.delete(path, False)


def _part_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Map each partition value under ``folder`` (``name=value``) to its data files in the order of their tasks."""
    fs = _fs(spark, folder)
    return {value: sorted(f.getPath().toString() for f in fs.listStatus(path) if f.getPath().getName().startswith("part-"))
            for value, path in _partition_folders(spark, folder)}


def _joined(spark: SparkSession, parts: list[str]) -> str:
    """Join finished part files in order and return the path of the whole file."""
    if len(parts) == 1:
        return parts[0]
    jvm, conf = _hadoop(spark)
    fs = _fs(spark, parts[0])
    try:
        rest = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
        for i, part in enumerate(parts[1:]):
            rest[i] = _path(spark, part)
        fs.concat(_path(spark, parts[0]), rest)
        return parts[0]
    except UnsupportedOperationException:
        whole = parts[0] + ".joined"
    out = fs.create(_path(spark, whole))
    try:
        for part in parts:
            source = fs.open(_path(spark, part))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, conf, False)
            finally:
                source.close()
    finally:
        out.close()
    return whole


def publish_text_files(lines: DataFrame, out_dir: str, name_col: str, order: list[str],
                       text_col: str) -> list[str]:
    """Write one text file per distinct ``name_col`` into ``out_dir``.

    ``lines`` holds one row per output line; ``order`` sorts the lines of a
    file.  Nothing is published before all files are complete.  Returns the
    names of the files published.
    """
    spark = lines.sparkSession
    make_dirs(spark, out_dir)
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    try:
        (lines.select(F.col(name_col).alias("__file"), *order, F.col(text_col).alias("value"))
         .repartitionByRange("__file", *order)
         .sortWithinPartitions("__file", *order)
         .select("__file", "value")
         .write.partitionBy("__file").text(staging))
        whole = {name: _joined(spark, parts) for name, parts in sorted(_part_files(spark, staging).items())}
        for name, part in whole.items():
            replace_file(spark, part, f"{out_dir.rstrip('/')}/{name}")
        return list(whole)
    finally:
        remove_own_folder(spark, staging)


def json_array_lines(elements: DataFrame, files: DataFrame, order: list[str]) -> DataFrame:
    """Lines of JSON array files: ``[``, the elements separated by commas, ``]``.

    ``elements`` has ``file_name``, ``element`` (JSON text) and the ``order``
    columns, which tell all elements of a file apart; it is read twice.
    ``files`` lists every file to write (one ``file_name`` per row, a few per
    term), so a file without elements still becomes ``[`` ``]``.
    """
    key = F.struct(*order)
    first = elements.groupBy("file_name").agg(F.min(key).alias("__first"))
    comma = F.when(key == F.col("__first"), "").otherwise(",")
    body = elements.join(F.broadcast(first), "file_name").select(
        "file_name", F.lit(1).alias("__part"), *order, F.concat(comma, "element").alias("value"))
    names = files.select("file_name").distinct()
    edge = lambda part, text: names.select("file_name", F.lit(part).alias("__part"), F.lit(text).alias("value"))
    return (body.unionByName(edge(0, "["), allowMissingColumns=True).unionByName(edge(2, "]"), allowMissingColumns=True))


def publish_json_arrays(elements: DataFrame, files: DataFrame, out_dir: str, order: list[str]) -> list[str]:
    """Publish one JSON array file per file name (see ``json_array_lines``)."""
    return publish_text_files(json_array_lines(elements, files, order), out_dir, "file_name", ["__part", *order], "value")
