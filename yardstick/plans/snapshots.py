"""Tables kept as numbered snapshots, each a folder that counts only once Spark has committed it."""

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    hadoop_path, fs = _file_system(spark, path)
    fs.delete(hadoop_path, True)


def snapshot_path(root: str, number: int) -> str:
    return f"{root}/snapshot={number:012d}"


def committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def newest_snapshot(spark: SparkSession, root: str) -> int | None:
    """Number of the newest committed snapshot below ``root``; none if there is none."""
    hadoop_path, fs = _file_system(spark, root)
    if not fs.exists(hadoop_path):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    numbers = sorted((int(name.partition("=")[2]) for name in names if name.startswith("snapshot=")), reverse=True)
    return next((n for n in numbers if committed(spark, snapshot_path(root, n))), None)
