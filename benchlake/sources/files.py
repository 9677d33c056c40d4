"""File and folder utilities for any Spark-supported file system, and readers for plain text files."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import UTC, datetime
from itertools import compress, islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from benchlake.session import get_fs_and_path, stage

FILES_PER_BATCH = 10_000
FILE_THREADS = 16
PARTS_FOLDER = "file"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def find_missing_files(spark: SparkSession, file_urls: Sequence[str]) -> list[str]:
    """Return the URLs whose files don't exist. Expects URLs encoded as Spark reports them."""
    with ThreadPoolExecutor(FILE_THREADS) as pool:
        return list(
            compress(
                file_urls,
                pool.map(lambda url: not exists(spark, unquote(url)), file_urls),
            )
        )


def read_small_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file on the driver, without starting a Spark job."""
    fs, path = get_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a single file."""
    fs, path = get_fs_and_path(spark, location)
    return fs.isFile(path)


def get_file_count_and_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the number of files at or under `location` and their total size in bytes."""
    fs, path = get_fs_and_path(spark, location)
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, path = get_fs_and_path(spark, folder)
    if not fs.mkdirs(path):
        raise OSError(f"could not create {folder}")


def list_names_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Yield the names directly in `folder` that match a glob pattern, in descending order.

    Yields nothing if `folder` is not a directory. Names are fetched lazily, so taking only the first is cheap.
    """
    fs, path = get_fs_and_path(spark, folder)
    if fs.isDirectory(path):
        _, glob_path = get_fs_and_path(spark, f"{folder}/{pattern}")
        yield from (
            status.getPath().getName() for status in reversed(fs.globStatus(glob_path))
        )


def archive_files(spark: SparkSession, file_urls: Iterable[str], archive: str) -> None:
    """Move files to a new subfolder of `archive`. Expects URLs encoded as Spark reports them.

    Each file name is prefixed with a sequence number, so an archived file is never overwritten.
    """
    urls = sorted(file_urls)
    if not urls:
        return
    folder = f"{archive}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    make_folder(spark, folder)

    def move_file(index: int, url: str) -> None:
        fs, source = get_fs_and_path(spark, unquote(url))
        _, destination = get_fs_and_path(spark, f"{folder}/{index}-{source.getName()}")
        if not fs.rename(source, destination):
            raise OSError(f"could not move {url} to {folder}")

    with ThreadPoolExecutor(FILE_THREADS) as pool:
        list(pool.map(move_file, range(1, len(urls) + 1), urls))


def _list_file_urls(fs, path) -> Iterator[str]:
    """Recursively yield the URLs of the files Spark would read at `path`, using a paginated listing."""
    children = fs.listStatusIterator(path)
    while children.hasNext():
        status = children.next()
        child = status.getPath()
        if not child.getName().startswith(("_", ".")):
            yield from (
                _list_file_urls(fs, child)
                if status.isDirectory()
                else [child.toUri().toString()]
            )


def consume_files(
    spark: SparkSession,
    location: str,
    consume: Callable[[list[str]], None],
    archive: str | None,
    ending: str = "",
) -> None:
    """Call `consume` with the glob-escaped paths of the files at or under `location` with the suffix `ending`.

    Files are processed in batches of `FILES_PER_BATCH`. Each processed batch is moved to `archive`, if set.
    """
    urls = (
        url
        for url in _list_file_urls(*get_fs_and_path(spark, location))
        if url.endswith(ending)
    )
    while batch := list(islice(urls, FILES_PER_BATCH)):
        consume([re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url)) for url in batch])
        if archive:
            archive_files(spark, batch, archive)


def decode_url_path(column: str) -> Column:
    """Decode a URL-encoded path or file name from Spark's file source metadata."""
    return url_decode(replace(col(column), lit("+"), lit("%2B")))


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path relative to `folder`, for rows read from that folder."""
    fs, path = get_fs_and_path(spark, folder)
    prefix = fs.makeQualified(path).toString().rstrip("/") + "/"
    return substr(decode_url_path("_metadata.file_path"), lit(len(prefix) + 1))


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under `folder` as a (path, body) row, matching the `config_files` schema."""
    files_df = spark.read.option("recursiveFileLookup", "true").text(
        folder, wholetext=True
    )
    return files_df.select(
        relative_path(spark, folder).alias("path"), col("value").alias("body")
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line of the files under `folder` as (path, modified_at, line_no, raw), preserving its bytes.

    Part files that Spark wrote to a `file=<name>` folder are treated as a single file `<name>`. Large files are
    read in parallel splits, and line numbers are derived from per-split line counts to avoid shuffling the lines.
    The lines are staged first, because a rescan could use different splits if executors were added or removed.
    """
    part_path = relative_path(spark, folder)
    lines_df = stage(
        spark.read.option("recursiveFileLookup", "true")
        .text(folder, lineSep="\n")
        .select(
            regexp_replace(
                part_path, rf"\A{PARTS_FOLDER}=([^/]+)/part-[^/]+\z", "$1"
            ).alias("path"),
            part_path.alias("part"),
            col("_metadata.file_modification_time").alias("modified_at"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            col("value").cast("binary").alias("bytes"),
        )
    )
    splits_df = lines_df.groupBy("path", "part", "split").agg(
        F.min("place").alias("first"), count("*").alias("lines")
    )
    offsets_df = splits_df.selectExpr(
        "path",
        "part",
        "split",
        "sum(lines) OVER (PARTITION BY path ORDER BY part, split) - lines - first + 1 AS shift",
    )
    return lines_df.join(stage(offsets_df), ["path", "part", "split"]).selectExpr(
        "path",
        "modified_at",
        "place + shift AS line_no",
        "if(endswith(bytes, X'0D'), substr(bytes, 1, length(bytes) - 1), bytes) AS raw",
    )
