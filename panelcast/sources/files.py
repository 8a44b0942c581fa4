"""Writing deliverable files.

``write_single_csv`` produces one headed CSV file without funnelling the rows
through one task: executors write headerless part files in parallel, then
the part files are concatenated byte for byte behind a header line through
the Hadoop file system API, so no row is parsed or held by the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_single_csv(spark: SparkSession, df: DataFrame, path: str, **options: str | bool) -> str:
    """Write ``df`` as the headed file ``path``; ``options`` are those of Spark's CSV writer."""
    parts_dir = f"{path}.parts"
    df.write.mode("overwrite").options(**options).option("header", False).csv(parts_dir)
    jvm = spark._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    statuses = fs.listStatus(jvm.org.apache.hadoop.fs.Path(parts_dir))
    parts = sorted(str(s.getPath().toString()) for s in statuses if s.getPath().getName().startswith("part-"))
    out = fs.create(target, True)
    try:
        header = (",".join(df.columns) + "\n").encode("utf-8")
        out.write(bytearray(header))
        for part in parts:
            stream = fs.open(jvm.org.apache.hadoop.fs.Path(part))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()
    return path
