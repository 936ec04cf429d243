"""Path listing and marker file utilities for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that non-JVM code resolves the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if ``path`` is not a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def list_matching_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List paths matching a glob pattern, relative to ``base_dir``. A missing directory yields an empty list."""
    fs, hadoop_path = _resolve_hadoop_path(spark, base_dir)
    statuses = fs.globStatus(_resolve_hadoop_path(spark, f"{base_dir}/{pattern}")[1])
    if not statuses:
        return []
    # Serialize the paths in the JVM as "{first,second}", since hundreds of individual Py4J calls are slow.
    apache = spark._jvm.org.apache
    prefix = f"{fs.makeQualified(hadoop_path)}/"
    listing = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return listing[1 + len(prefix) : -1].split(f",{prefix}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def validate_overwrite_target(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` is a file or contains anything other than Spark output."""
    fs, all_files_glob = _resolve_hadoop_path(spark, f"{path}/*")
    _, spark_output_glob = _resolve_hadoop_path(
        spark, f"{path}/{{part-*,_SUCCESS,_temporary}}"
    )
    has_other_files = len(fs.globStatus(all_files_glob)) > len(
        fs.globStatus(spark_output_glob)
    )
    if has_other_files or get_file_size(spark, path) is not None:
        raise FileExistsError(
            f"{path} holds something other than the output of an earlier run"
        )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
