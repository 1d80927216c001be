"""Landed daily archives: listing, arrival dates, raw lines and field decoding.

A day's archive is a zip whose first entry is headerless tab-separated text, one news
report per line. The decoded form used everywhere else is the *feed*: eleven named text
fields plus the arrival date (``file_date``) and the line's position (``line_no``).

``read_zip_archives`` decodes real zip files with the ``binaryFile`` source, one archive
per task; ``scan_archives`` works on lines that are already unpacked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import arrival_date_from_name
from tidemark.operators.days import day_archive_path, readable_archive
from tidemark.spec import DEFAULT_SPEC, IndexSpec

# Zero-based positions of the fields the index reads, and their names.
FEED_FIELDS = (
    (1, "sqldate"),
    (7, "a1_country"),
    (17, "a2_country"),
    (26, "event_code"),
    (28, "root_code"),
    (30, "goldstein"),
    (31, "num_mentions"),
    (50, "action_geo"),
    (53, "action_lat"),
    (54, "action_long"),
    (57, "source_url"),
)

# Field texts read as missing, exactly as listed (case matters).
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

FEED_TEXT_COLUMNS = tuple(name for _, name in FEED_FIELDS)

FEED_SCHEMA = T.StructType(
    [T.StructField("file_date", T.DateType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS]
)

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("members", T.ArrayType(T.StringType())),
])


def file_name_of(path_column: str = "path"):
    """The last segment of a path."""
    return F.regexp_extract(F.col(path_column), r"([^/]*)$", 1)


def stamp_arrival(lines: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Each raw line tagged with the arrival date its archive's name states (else NULL)."""
    return lines.withColumn("file_date", arrival_date_from_name("file_name", spec.archive_suffix))


def _field(parts, position: int):
    raw = F.try_element_at(parts, F.lit(position + 1))
    # Regex is anchored at a leading quote, so other fields pass through unchanged.
    unquoted = F.regexp_replace(raw, r'^"([^"]*)"?', "$1")
    return F.when(~unquoted.isin(["", *MISSING_TOKENS]), unquoted)


def parse_feed(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Raw tab-separated lines decoded by position into the named feed fields, as text.

    Empty lines are dropped and a trailing carriage return is removed. A field that
    starts with a double quote loses it and the next quote. Short lines give NULL for
    missing positions; fields past the last one read are ignored. Empty fields and the
    missing-value tokens read as NULL; leading zeros and spaces are kept.
    """
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = F.split(body, "\t", -1)
    return (lines.where(F.col("line") != "")
            .select(*keep, parts.alias("_parts"))
            .select(*keep, *[_field(F.col("_parts"), pos).alias(name)
                             for pos, name in FEED_FIELDS]))


def archive_for_days(days: DataFrame, listing: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Each day with its landed archive (inner: absent days drop out) and readability."""
    files = readable_archive(listing).select("path", "readable")
    return (days.withColumn("path", day_archive_path("date", spec))
            .join(files, "path", "inner")
            .withColumn("file_name", file_name_of("path")))


def scan_archives(days: DataFrame, listing: DataFrame, lines: DataFrame,
                  spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Numbered raw lines of each requested day's archive; unreadable archives void whole.

    A readable archive gives all its lines (empty ones included) with a NULL error; an
    ``error`` that the lines themselves carry, as of a damaged zip member, is kept. A
    present but unreadable archive gives one row with NULL line and error 'unreadable'.
    The archive list holds at most one row per requested day, a size the calendar bounds,
    so it is broadcast to the line scan and the lines never shuffle.
    """
    found = archive_for_days(days, listing, spec)
    ok = found.where(F.col("readable")).select(F.col("date").alias("file_date"), "file_name")
    error = F.col("error") if "error" in lines.columns else F.lit(None).cast("string")
    read = (lines.join(F.broadcast(ok), "file_name", "inner")
            .select("file_date", "line_no", "line", error.alias("error")))
    bad = found.where(~F.col("readable")).select(
        F.col("date").alias("file_date"), F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("line"), F.lit("unreadable").alias("error"))
    return read.unionByName(bad)


def decode_day_lines(scanned: DataFrame) -> DataFrame:
    """Feed rows from scanned archive lines (error rows and empty lines drop out)."""
    ok = scanned.where(F.col("error").isNull())
    return parse_feed(ok, keep=("file_date", "line_no"))


# Lines per Arrow batch sent back from the decoder; keeps batches small for big archives.
_LINES_PER_BATCH = 65536


def _lines_of(content: bytes):
    """The lines of a zip's first member in batches, none of them before all are known to be sound.

    The member is unpacked twice as a stream, first to test checksum, encoding and content and
    then for its lines, so memory holds the packed bytes and one batch whatever the text's size.
    Lines end at line feeds only. A line that is a mere carriage return counts as empty.
    """
    import io
    import zipfile
    from itertools import batched

    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        first = archive.namelist()[0]

        def lines():
            with archive.open(first) as member:
                for line in io.TextIOWrapper(member, "utf-8", newline="\n"):
                    line = line.removesuffix("\n")
                    yield "" if line == "\r" else line

        if sum(line != "" for line in lines()) == 0:
            raise ValueError("no line has any text")
        yield from batched(lines(), _LINES_PER_BATCH)


def _unzip_first_member(batches):
    """Arrow batches of (path, content) to (path, line_no, line, error) rows.

    Input batches are bounded in bytes by Spark's Arrow settings; archives are taken out
    of them one at a time.
    """
    import pyarrow as pa

    names = ["path", "line_no", "line", "error"]
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            path, done = path.as_py(), 0
            try:
                for lines in _lines_of(content.as_py()):
                    n = len(lines)
                    yield pa.record_batch(
                        [pa.array([path] * n), pa.array(range(done + 1, done + n + 1), pa.int64()),
                         pa.array(lines), pa.array([None] * n, pa.string())], names)
                    done += n
            except Exception:
                # Broken zips fail in many ways. The first pass meets every fault of the content.
                if done:
                    raise
                yield pa.record_batch(
                    [pa.array([path]), pa.array([None], pa.int64()), pa.array([None], pa.string()),
                     pa.array(["unreadable"])], names)


def lines_from_files(files: DataFrame) -> DataFrame:
    """(file_name, line_no, line, error) rows from binary files (``path``, ``content``).

    Works on a batch read or a streaming micro-batch of the ``binaryFile`` source.
    """
    decoded = files.select("path", "content").mapInArrow(
        _unzip_first_member, "path string, line_no long, line string, error string")
    return decoded.select(file_name_of("path").alias("file_name"), "line_no", "line", "error")


def read_zip_archives(spark, folder: str, spec: IndexSpec = DEFAULT_SPEC,
                      names: list[str] | None = None) -> DataFrame:
    """Decode landed zip archives into (file_name, line_no, line, error) rows.

    One whole archive is read and validated before any of its lines is emitted, so a
    corrupt file yields one error row and never a partial day. Zips are not splittable,
    so each archive is one task's work; keep ``maxFilesPerTrigger``-sized or per-day
    batches for large backfills. With ``names`` only those files of the folder are opened.
    """
    paths = folder if names is None else [f"{folder}/{name}" for name in names]
    if paths == []:
        return lines_from_files(spark.createDataFrame([], "path string, content binary"))
    raw = (spark.read.format("binaryFile")
           .option("pathGlobFilter", "*" + spec.archive_suffix)
           .load(paths))
    return lines_from_files(raw)


def lines_from_table(archives: DataFrame):
    """A reader of archives kept as rows (``file_name``, ``content``), for the ingest's ``lines``.

    The asked names become a filter in the scan, so row groups without them stay unread, and a
    run without pending days reads no content at all.
    """
    def read(names: list[str]) -> DataFrame:
        asked = archives.where(F.col("file_name").isin(names))
        return lines_from_files(asked.withColumnRenamed("file_name", "path"))
    return read


def listing_by_name(names: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Listing rows for archives of which only ``file_name`` is known, without opening them.

    They are taken as readable. One that proves damaged when its day is ingested is recorded as
    missing then.
    """
    return names.select(F.concat(F.lit(spec.landing_folder), "file_name").alias("path"),
                        F.lit(1).cast("long").alias("size_bytes"),
                        F.lit(None).cast("timestamp").alias("modified_at"),
                        F.array(F.lit("")).alias("members"))


def _zip_members(batches):
    """Arrow batches of binary files to their zip entry names (NULL when unreadable)."""
    import io
    import zipfile

    import pyarrow as pa

    for batch in batches:
        members = []
        contents = batch.column("content")
        for i in range(batch.num_rows):
            try:
                with zipfile.ZipFile(io.BytesIO(contents[i].as_py())) as zf:
                    members.append(zf.namelist())
            except Exception:
                members.append(None)
        yield pa.record_batch(
            [batch.column("path"), batch.column("length"), batch.column("modificationTime"),
             pa.array(members, type=pa.list_(pa.string()))],
            names=["path", "size_bytes", "modified_at", "members"])


def listing_from_files(files: DataFrame, prefix: str | None = None) -> DataFrame:
    """Listing rows (path, size, landing time, zip entry names) from binary files.

    ``path`` is made relative by keeping only the file name after ``prefix`` (for
    instance ``landing/events/``) so it compares with the landing paths of days; entry
    names are NULL for files that do not open as zips.
    """
    listed = files.select("path", "length", "modificationTime", "content").mapInArrow(
        _zip_members,
        "path string, size_bytes long, modified_at timestamp, members array<string>")
    if prefix:
        listed = listed.withColumn(
            "path", F.concat(F.lit(prefix), F.regexp_extract("path", r"([^/]*)$", 1)))
    return listed


def empty_files(spark, folder: str, prefix: str | None = None) -> DataFrame:
    """Listing rows of the folder's zero-byte files, which file sources skip when reading.

    An empty archive is a corrupt one, so it must be listed (and its day recorded as
    missing) rather than look not yet published. The folder's file statuses come from the
    session's Hadoop file system; only names, sizes and times are read, one entry per
    landed file. Names starting with ``_`` or ``.`` are skipped, as file sources do.
    """
    import datetime as dt

    sc = spark.sparkContext
    root = sc._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    rows = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            if not status.isFile() or status.getLen() != 0:
                continue
            path = status.getPath()
            name = path.getName()
            if name.startswith(("_", ".")):
                continue
            landed = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
            rows.append((f"{prefix}{name}" if prefix else path.toString(), 0, landed, None))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def list_landing(spark, folder: str, prefix: str | None = None) -> DataFrame:
    """The landing folder's listing, empty files included; each file is read once, in its own task."""
    listed = listing_from_files(spark.read.format("binaryFile").load(folder), prefix)
    return listed.unionByName(empty_files(spark, folder, prefix))
