"""Discover raw CSV exports and assign each file to a feed."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from starcast.sources.shop import (
    SCHEMAS,
    SHOP_TABLES,
    read_table,
    stream_table,
    table_path,
)
from starcast.storage.files import Location
from starcast.storage.scratch import materialize

FEEDS = {feed: SCHEMAS[feed] for feed in (*SHOP_TABLES, "shop_sellers")}
FILES_PER_BATCH = 1000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _file_id(uri: Column) -> Column:
    """Return the URL-decoded file path as ``file_id``."""
    return url_decode(
        replace(regexp_replace(uri, ":///", ":/"), lit("+"), lit("%2B"))
    ).alias("file_id")


@dataclass(frozen=True)
class _Source:
    """A file or directory for one ``feed``. If ``feed`` is None, each CSV file's feed is inferred from its path."""

    location: Location
    feed: str | None

    def feed_of(self, uri: Column) -> Column:
        if self.feed:
            return lit(self.feed)
        fs, path = self.location.hadoop()
        rel_path = regexp_replace(
            uri,
            rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{fs.makeQualified(path).depth()}}}",
            "",
        )
        feeds = "|".join(FEEDS)
        rules = (
            (rel_path, rf".*/({feeds})/"),
            (uri, rf"/({feeds})[^/]*\z"),
            (uri, r"([^/]*)\.[^./]*\z"),
        )
        return coalesce(
            *(nullif(regexp_extract(*rule, 1), lit("")) for rule in rules), lit("")
        )

    def load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        glob_pattern = "*" if self.feed else "*.[cC][sS][vV]"
        return reader.load(
            self.location.path, recursiveFileLookup=True, pathGlobFilter=glob_pattern
        )


@dataclass(frozen=True)
class Exports:
    """The exports in ``data_dir``, from ``feed_paths``, the ``csv_files`` table or CSV files, in order of precedence.

    A CSV file's feed is inferred from a directory name under ``data_dir``, falling back to the file name prefix.
    Files of feeds not in ``wanted`` are never opened. Files that match no feed are kept so they can be reported.
    """

    spark: SparkSession
    data_dir: str
    feed_paths: Mapping[str, str] | None = None
    wanted: Collection[str] = tuple(FEEDS)

    def texts(self) -> DataFrame:
        """Read each file into one row with ``file_id``, ``feed`` and ``csv_text``."""
        if self._is_table():
            return read_table(self.spark, self.data_dir, "csv_files").filter(
                self._is_relevant(col("feed"))
            )
        raw = self._scan(
            self.spark.read.format("binaryFile"),
            col("content").cast("string").alias("csv_text"),
        )
        # Spark returns no row for zero-byte files, so add them back for reporting.
        empty_files = materialize(
            self.files().join(raw.select("file_id"), "file_id", "left_anti")
        )
        return raw.unionByName(empty_files, allowMissingColumns=True)

    def stream(self) -> DataFrame:
        """Stream files as they arrive, with the same columns as :meth:`texts`."""
        if self._is_table():
            raw = stream_table(self.spark, self.data_dir, "csv_files", FILES_PER_BATCH)
            return raw.filter(self._is_relevant(col("feed")))
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.option("maxFilesPerTrigger", FILES_PER_BATCH)
        return self._scan(reader, col("content").cast("string").alias("csv_text"))

    def lines(self) -> DataFrame:
        """Return each ``line`` with its ``file_id`` and split offset (``piece``). One task reads a split in order."""
        if self._is_table():
            raise ValueError(
                "Only real files can be read in pieces, not the rows of a csv_files table"
            )
        reader = self.spark.read.format("text").option("lineSep", "\n")
        split_offset = col("_metadata.file_block_start").alias("piece")
        return self._scan(reader, split_offset, col("value").alias("line")).drop("feed")

    def files(self) -> DataFrame:
        """Return each file's ``file_id`` and ``feed`` from Spark's file listing, which stays in the JVM."""
        jvm = self.spark._jvm
        uri = col("value")
        listings = []
        for source in self._sources():
            scan = source.load(self.spark.read.format("binaryFile"))
            uris = jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toList()
            jdf = self.spark._jsparkSession.createDataset(
                uris, jvm.org.apache.spark.sql.Encoders.STRING()
            ).toDF()
            listings.append(
                DataFrame(jdf, self.spark).select(
                    _file_id(uri), source.feed_of(uri).alias("feed")
                )
            )
        return reduce(DataFrame.union, listings).filter(self._is_relevant(col("feed")))

    def listing(self) -> DataFrame:
        """Return the path, size and modification time of the underlying files without reading them."""
        reader = self.spark.read.format("binaryFile")
        columns = ("path", "length", "modificationTime")
        if self._is_table():
            return reader.load(table_path(self.data_dir, "csv_files")).select(*columns)
        return self._scan(reader, *columns)

    def _is_table(self) -> bool:
        return (
            not self.feed_paths
            and Location(self.spark, table_path(self.data_dir, "csv_files")).exists()
        )

    def _is_relevant(self, feed: Column) -> Column:
        return ~feed.isin([name for name in FEEDS if name not in self.wanted])

    def _sources(self) -> list[_Source]:
        root = Location(self.spark, self.data_dir)
        explicit_sources = [
            _Source(root / path, feed) for feed, path in (self.feed_paths or {}).items()
        ]
        return explicit_sources or [_Source(root, None)]

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, *columns: Column | str
    ) -> DataFrame:
        # Spark pushes filters on this column down to the file listing, pruning files before opening them.
        uri, scans = col("_metadata.file_path"), []
        for source in self._sources():
            feed = source.feed_of(uri)
            files = source.load(reader).filter(self._is_relevant(feed))
            scans.append(files.select(_file_id(uri), feed.alias("feed"), *columns))
        return reduce(DataFrame.union, scans)
